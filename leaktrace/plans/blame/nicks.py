"""Seller nickname history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead

from leaktrace.functions import all_not_null
from leaktrace.operators.ordering import top_label
from leaktrace.plans.blame.calls import count_distinct_orders
from leaktrace.sources.day_table import conform_to_schema
from leaktrace.sources.feeds import read_feed
from leaktrace.sources.schemas import LONG, STRING, build_schema
from leaktrace.sources.workspace import resolve_output_dir

NICK_HISTORY_SCHEMA = build_schema(
    ("seller_id", LONG, "seller with case orders"),
    ("valid_from", STRING, "first batch day with this nick"),
    (
        "valid_to",
        STRING,
        "first batch day with the next nick, null for the current one",
    ),
    ("seller_nick", STRING, "name of the seller"),
)


def build_nick_versions(case_calls: DataFrame) -> DataFrame:
    """Build SCD2 rows, starting a new version whenever a seller's top daily nickname by order count changes."""
    calls_with_nick = case_calls.filter(all_not_null("seller_id", "seller_nick"))
    seller_window = Window.partitionBy("seller_id").orderBy("valid_from")
    return (
        count_distinct_orders(calls_with_nick, "seller_id", "ds", "seller_nick")
        .groupBy("seller_id", col("ds").alias("valid_from"))
        .agg(top_label("seller_nick", "orders").alias("seller_nick"))
        .withColumn(
            "unchanged",
            lag("seller_nick").over(seller_window).eqNullSafe(col("seller_nick")),
        )
        .filter(~col("unchanged"))
        .select(
            "seller_id",
            "valid_from",
            lead("valid_from").over(seller_window).alias("valid_to"),
            "seller_nick",
        )
    )


def seller_nick_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history of nicknames seen in case calls, with one valid nickname per seller at any time."""
    path = f"{resolve_output_dir(spark, out_dir)}/seller_nick_history"
    versions = build_nick_versions(read_feed(spark, data_dir, "case_calls"))
    conform_to_schema(versions, NICK_HISTORY_SCHEMA).write.mode("overwrite").parquet(
        path
    )
    return spark.read.schema(NICK_HISTORY_SCHEMA).parquet(path)
