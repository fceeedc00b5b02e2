"""Operators for computing shares of a group total and combining them with priors into posteriors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, try_divide, when
from pyspark.sql.types import DecimalType

from leaktrace.functions import all_not_null
from leaktrace.functions.ratios import rounded_product, rounded_ratio
from leaktrace.operators.joins import skew_join, with_totals

# Decimal scales for shares and priors, and for weights and posteriors.
SHARE_PLACES = 5
WEIGHT_PLACES = 3
SHARE_TYPE = DecimalType(20, SHARE_PLACES)
WEIGHT_TYPE = DecimalType(28, WEIGHT_PLACES)

# Prior for entities with no history, which are treated as maximally suspicious.
DEFAULT_PRIOR = 1


def with_group_share(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    scale: int = SHARE_PLACES,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``total``, the sum of ``value_col`` per ``keys``, and ``output_col``, the row's rounded share of it.

    With ``split_by``, a group has one total for each value of those columns and every row is returned
    once per total. A row with a null key belongs to no group and is returned once, with a null share.
    """
    has_keys = all_not_null(*keys)
    split_exprs = [when(has_keys, col(column)).alias(column) for column in split_by]
    totals = df.groupBy(*keys, *split_exprs).agg(
        F.sum(when(has_keys, col(value_col))).alias("total")
    )
    return skew_join(df, totals.drop(*split_by), keys).withColumn(
        output_col, rounded_ratio(value_col, "total", scale)
    )


def with_fraction(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the row's unrounded fraction of the sum of ``value_col`` per ``keys``."""
    totals_df = with_totals(df, keys, _total=F.sum(value_col))
    return totals_df.withColumn(output_col, try_divide(value_col, "_total")).drop(
        "_total"
    )


def with_weight(df: DataFrame, share_col: str) -> DataFrame:
    """Add ``weight`` as ``share_col`` times ``prior``. Null priors are flagged ``unseen`` and set to the default."""
    prior = coalesce("prior", lit(DEFAULT_PRIOR))
    weight = rounded_product(share_col, prior, WEIGHT_PLACES).cast(WEIGHT_TYPE)
    return df.withColumns(
        {"unseen": col("prior").isNull(), "prior": prior, "weight": weight}
    )


def weight_by_prior(
    shares: DataFrame, priors: DataFrame, keys: Sequence[str], share_col: str
) -> DataFrame:
    """Left join the ``prior`` column from ``priors``, then apply :func:`with_weight`. Null keys never match."""
    return with_weight(
        shares.join(priors.select(*keys, "prior"), list(keys), "left"), share_col
    )


def normalise_weights(
    df: DataFrame, keys: Sequence[str], split_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``total``, the sum of a group's weights, and ``posterior``, each weight's share of it."""
    normalised_df = with_group_share(
        df.drop("total"), keys, "weight", "posterior", WEIGHT_PLACES, split_by
    )
    return normalised_df.withColumns(
        {name: col(name).cast(WEIGHT_TYPE) for name in ("total", "posterior")}
    )


def normalise_and_rank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``posterior`` and each row's ``rank`` within its group by descending weight, as in SQL ``RANK``.

    Weights between 0 and 1 take at most 1,001 values, so the window over a group's distinct weights stays
    small regardless of the group's row count.
    """
    running_window = Window.partitionBy(*keys).orderBy(desc("weight"))
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_weights = (
        df.groupBy(*keys, "weight")
        .agg(count("*").alias("ties"), F.sum("weight").alias("mass"))
        .select(
            *keys,
            "weight",
            F.sum("mass").over(group_window).alias("total"),
            (F.sum("ties").over(running_window) - col("ties") + 1)
            .cast("int")
            .alias("rank"),
        )
        .withColumn(
            "posterior",
            rounded_ratio("weight", "total", WEIGHT_PLACES).cast(WEIGHT_TYPE),
        )
    )
    return skew_join(df, ranked_weights.drop("total"), [*keys, "weight"])
