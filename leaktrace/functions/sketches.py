"""HyperLogLog sketches of distinct ids. Unlike distinct counts, sketches can be merged across days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2**14 registers: at most 16 KB and a standard error of 0.8%. Low-cardinality sketches use four bytes per id.
REGISTER_BITS = 14


def build_sketch(id_col: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch."""
    return hll_sketch_agg(id_col, REGISTER_BITS)
