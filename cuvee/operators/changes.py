"""Change sets: row selection, limits, previews and applying changes to a table.

A change set is a DataFrame keyed by ``id`` with the new value in ``after``
(and, for label jobs, ``source`` and ``before``). A dry run is a change set
that is never applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_range_condition(start_id: int | None = None, end_id: int | None = None, key: str = "id") -> Column:
    """``start_id < key <= end_id``; a missing bound removes that side."""
    cond = F.lit(True)
    if start_id is not None:
        cond = cond & (F.col(key) > F.lit(start_id))
    if end_id is not None:
        cond = cond & (F.col(key) <= F.lit(end_id))
    return cond


def key_range(df: DataFrame, start_id: int | None = None, end_id: int | None = None, key: str = "id") -> DataFrame:
    """Rows with ``start_id < key <= end_id``. The filter reaches the Parquet scan."""
    if start_id is None and end_id is None:
        return df
    return df.where(key_range_condition(start_id, end_id, key))


def unfilled(df: DataFrame, target: str) -> DataFrame:
    """Rows whose ``target`` is NULL; '' counts as filled."""
    return df.where(F.col(target).isNull())


def first_n(df: DataFrame, n: int | None, key: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest ``key``; all rows when ``n`` is None.

    Planned as a top-N (``TakeOrderedAndProject``): each partition keeps its
    own n smallest, so memory stays bounded by n. 0 gives no rows.
    """
    if n is None:
        return df
    if n < 0:
        raise ValueError(f"limit must be >= 0, got {n}")
    return df.orderBy(key).limit(n)


def changed(before: str = "before", after: str = "after") -> Column:
    """True when ``after`` differs from ``before``, with NULL equal to NULL."""
    return ~F.col(before).eqNullSafe(F.col(after))


class DuplicateChangeError(ValueError):
    """A change set holds the same id more than once."""


def apply_changes(base: DataFrame, changes: DataFrame, target: str, key: str = "id", after: str = "after") -> DataFrame:
    """``base`` with ``target`` replaced by ``after`` for every id in ``changes``.

    NULL values in ``after`` are written too; rows outside the change set and
    all other columns keep their values; no row is inserted or removed. The
    change set is first grouped by id, which both counts repeats (in
    ``__changes``, checked by :func:`assert_single_changes`) and leaves it
    hash-partitioned by id, so the join reuses that partitioning instead of
    shuffling the change set again.
    """
    grouped = changes.groupBy(key).agg(
        F.count(F.lit(1)).alias("__changes"),
        F.max(F.col(after)).alias("__after"),
    )
    cols = [
        F.when(F.col("__changes").isNotNull(), F.col("__after")).otherwise(F.col(c)).alias(c) if c == target else F.col(c)
        for c in base.columns
    ]
    return base.join(grouped, key, "left").select(*cols, F.coalesce(F.col("__changes"), F.lit(0)).alias("__changes"))


def assert_single_changes(applied: DataFrame) -> None:
    """Fail when :func:`apply_changes` saw an id twice in its change set."""
    worst = applied.agg(F.max("__changes")).first()[0]
    if worst is not None and worst > 1:
        raise DuplicateChangeError("change set holds an id more than once")
