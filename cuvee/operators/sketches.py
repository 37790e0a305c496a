"""Approximate and frequency statistics over one column.

Distinct counts use Spark's HyperLogLog++ aggregate, which merges fixed-size
per-partition sketches. Heavy hitters are found with one partial-aggregated
count per value and a threshold taken from the exact total, so every
reported count is exact and the shuffle carries one row per distinct value
per partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def named(df: DataFrame, c: str) -> DataFrame:
    """Rows whose ``c`` is neither NULL nor ''."""
    return df.where(F.col(c).isNotNull() & (F.col(c) != F.lit("")))


def approx_distinct(df: DataFrame, c: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: exact ``n_rows`` with a value and estimated ``n_distinct`` values."""
    return named(df, c).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(c, rsd).alias("n_distinct"),
    )


def heavy_hitters(df: DataFrame, c: str, phi: float, count_col: str = "est_count") -> DataFrame:
    """Values held by at least ``phi`` of the rows that have a value, with their counts.

    The total is one global count; the per-value counts combine map-side, so
    a value held by a third of the table costs one partial count per
    partition. Counts are exact, which meets any error bound.
    """
    src = named(df, c)
    total = src.count()
    threshold = max(1, math.ceil(phi * total - 1e-9))
    return src.groupBy(c).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) >= threshold)
