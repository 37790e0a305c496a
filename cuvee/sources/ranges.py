"""Id ranges for the files of a snapshot, so that a key-range job opens only those it needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.session import staged

# Files hold fewer rows where all cores would not have one to write.
ROWS_PER_FILE = 1_000_000
LOWEST = -(2**63)


def file_count(ids: DataFrame) -> int:
    return max(1, -(-ids.count() // ROWS_PER_FILE), ids.sparkSession.sparkContext.defaultParallelism)


def near_equal_ranges(ids: DataFrame, parts: int, key: str = "id") -> list[int]:
    """The upper bounds of all but the last of ``parts`` ranges of about as many rows.

    One pass over the ids with a bounded summary per task, and no shuffle of them.
    """
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return []
    return ids.agg(F.percentile_approx(key, shares, max(10_000, 20 * parts))).first()[0] or []


def equal_ranges(ids: DataFrame, parts: int, key: str = "id") -> list[int]:
    """As :func:`near_equal_ranges`, but no range has over one row more than another.

    The ids are range-partitioned, so that the rank of each is known from the
    sizes of the partitions before its own. Only sizes and bounds are collected.
    """
    dealt = staged(ids.select(key).repartitionByRange(key).withColumn("part", F.spark_partition_id()), "id-order")
    sizes = sorted(map(tuple, dealt.groupBy("part").agg(F.count(F.lit(1))).collect()))
    n, before, wanted = sum(size for _, size in sizes), 0, []
    ranks = [i * n // parts for i in range(1, parts)]
    for part, size in sizes:
        wanted += [(part, rank - before, rank) for rank in sorted(set(ranks)) if before < rank <= before + size]
        before += size
    if not wanted:
        return [LOWEST] * (parts - 1)
    place = F.row_number().over(Window.partitionBy("part").orderBy(key)).alias("place")
    bounds = F.broadcast(ids.sparkSession.createDataFrame(wanted, "part int, place int, rank bigint"))
    found = {r["rank"]: r[key] for r in dealt.select(key, "part", place).join(bounds, ["part", "place"]).collect()}
    return [found.get(rank, LOWEST) for rank in ranks]


def range_of(key: str | Column, bounds: Sequence[int]) -> Column:
    """The number, from 0, of the range that a value is in: how many bounds it exceeds. NULL is in the first."""
    value = F.col(key) if isinstance(key, str) else key
    if not bounds:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    known = F.lit(list(bounds)).cast("array<bigint>")
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) < value, at + step).otherwise(at))


def by_ranges(df: DataFrame, bounds: Sequence[int], key: str = "id") -> DataFrame:
    """``df`` with each range in a partition of its own."""
    return df.repartitionById(len(bounds) + 1, range_of(key, bounds))
