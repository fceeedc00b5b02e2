"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from leaktrace.llm.documents import row_struct
from leaktrace.operators.ordering import with_running_sums
from leaktrace.sources.workspace import materialize

# Multiplier of the paper's 64-bit linear congruential generator. Spark raises on overflow, so products are computed
# from 32-bit halves; a signed low half keeps each partial product within 63 bits.
_MULTIPLIER = 2862933555777941757
_HIGH_FACTOR = (_MULTIPLIER + 2**31) >> 32
_LOW_FACTOR = _MULTIPLIER - (_HIGH_FACTOR << 32)
# A key needs about ln(num_shards) jumps. Even with 2**31 shards, the probability of exceeding this is below 1e-50.
_MAX_JUMPS = 128


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(lit(2**32 - 1))


def _jump_state(high: Column, low: Column, shard: Column, next_shard: Column) -> Column:
    fields = {"high": high, "low": low, "shard": shard, "ahead": next_shard}
    return struct(*(field.cast("long").alias(name) for name, field in fields.items()))


def _jump_step(state: Column) -> Column:
    low = state["low"] * _LOW_FACTOR + 1
    high = _low_32_bits(
        shiftright(low, 32)
        + _low_32_bits(state["high"] * _LOW_FACTOR)
        + state["low"] * _HIGH_FACTOR
    )
    next_shard = floor(
        (state["ahead"] + 1) * (lit(2.0**31) / (shiftright(high, 1) + 1))
    )
    return _jump_state(high, _low_32_bits(low), state["ahead"], next_shard)


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a zero-based shard. Adding a shard moves an equal share of keys to it and no others."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be from 1 to 2**31 - 1, got {num_shards}"
        )
    return aggregate(
        sequence(lit(1), lit(min(num_shards, _MAX_JUMPS))),
        _jump_state(shiftrightunsigned(key, 32), _low_32_bits(key), lit(0), lit(0)),
        lambda state, _: when(state["ahead"] < num_shards, _jump_step(state)).otherwise(
            state
        ),
        lambda state: state["shard"].cast("int"),
    )


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null is treated as a regular key."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based row number within the shard in key order.

    Rows with the same key get the same shard and consecutive slots, and null keys sort last within their shard.
    Existing ``shard`` and ``slot`` columns are replaced. Empty input produces no rows. Slots are computed over
    sorted ranges, so neither a shard nor a hot key has to fit in a single task.
    """
    sharded = df.select(
        row_struct(),
        col(key).alias("key"),
        shard_for_key(key, num_shards).alias("shard"),
    )
    sharded = materialize(
        sharded.withColumns(
            {"content": xxhash64("row"), "tie": monotonically_increasing_id()}
        )
    )
    order = [asc_nulls_last("key"), col("content"), col("tie")]
    numbered = with_running_sums(sharded, ["shard"], order, reached=lit(1))
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered.select(
        *passthrough_cols, "shard", (col("reached") - 1).alias("slot")
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet under ``path/shard=<n>``, splitting large shards across files. ``path`` must not already exist."""
    df.withColumn("shard", shard_for_key(key, num_shards)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)
