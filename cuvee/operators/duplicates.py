"""Duplicate detection: composite-key groups, repeated values and row flags.

All operators aggregate first and join second. The aggregate drops NULL keys
before the shuffle and combines hot keys map-side, so a key held by a third of
the table costs one partial count per partition, not a skewed task. The join
back to the rows is planned by Spark: adaptive execution turns it into a
broadcast join when the measured duplicate side is small and splits skewed
partitions otherwise. No hint is given, because the duplicate side grows with
the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_KEYS = ("winery_name", "ws_name", "ws_url")


def _band(cnt: Column, min_count: int | None, max_count: int | None) -> Column:
    cond = cnt > 1
    if min_count is not None:
        cond = cond & (cnt >= min_count)
    if max_count is not None:
        cond = cond & (cnt <= max_count)
    return cond


def duplicate_groups(
    df: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    min_count: int | None = None,
    max_count: int | None = None,
    count_col: str = "cnt",
) -> DataFrame:
    """Key tuples held by two or more rows, with their row count.

    Raw values compared exactly; a row with NULL in any key part is left out,
    while '' and whitespace-only parts are valid. ``min_count`` and
    ``max_count`` keep an inclusive band of sizes.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    cnt = F.col(count_col)
    return (
        df.where(not_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(_band(cnt, min_count, max_count))
    )


def value_key(c: str, key: str | None = None, collation: str | None = None) -> Column:
    """The comparison key of a value: raw, lower-cased, or under a collation."""
    col = F.col(c)
    if collation is not None:
        return F.collate(col, collation)
    if key == "lower":
        return F.lower(col)
    if key is None:
        return col
    raise ValueError(f"unknown key {key!r}")


def duplicate_values(
    df: DataFrame,
    c: str = "ws_name",
    key: str | None = None,
    collation: str | None = None,
    key_col: str | None = None,
    count_col: str = "cnt",
    spellings_col: str | None = None,
) -> DataFrame:
    """Values of ``c``, neither NULL nor '', held by two or more rows.

    ``key='lower'`` compares lower-cased values and ``collation`` compares
    under a Spark collation such as ``UNICODE_CI_AI``. The result column is
    ``key_col`` (default: ``c`` itself). ``spellings_col`` adds the number of
    distinct raw spellings per key.
    """
    key_col = key_col or c
    src = df.where(F.col(c).isNotNull() & (F.col(c) != F.lit("")))
    k = value_key(c, key, collation).alias(key_col)
    if spellings_col is None:
        return (
            src.groupBy(k)
            .agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1)
        )
    # Count spellings without a distinct aggregate keyed on the value alone:
    # first collapse to (key, spelling), which spreads a hot key over many
    # spellings, then count per key.
    per_spelling = src.groupBy(k, F.col(c).alias("__spelling")).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_spelling.groupBy(key_col)
        .agg(F.sum("__n").alias(count_col), F.count(F.lit(1)).alias(spellings_col))
        .where(F.col(count_col) > 1)
    )


def _lookup(df: DataFrame) -> DataFrame:
    """The aggregated side of a join back to the rows, dealt evenly over the tasks.

    An aggregate is already partitioned by its key, and a join would build on
    that; adaptive execution can then not split a key that many rows hold. After
    this small exchange both sides of the join get exchanges of their own,
    which it can split.
    """
    return df.hint("rebalance")


def group_members(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    count_col: str = "cnt",
    size_col: str = "group_size",
) -> DataFrame:
    """Every row whose key tuple is a group of ``groups``, with the group size.

    Plain equality, so rows with a NULL key part never match. No survivor is
    chosen and no row is dropped.
    """
    g = _lookup(groups.select(*keys, F.col(count_col).alias(size_col)))
    return df.join(g, list(keys), "inner")


def flag_duplicates(
    df: DataFrame,
    dups: DataFrame,
    c: str = "ws_name",
    flag_col: str = "ws_name_dup",
    key: str | None = None,
    collation: str | None = None,
    dup_key_col: str | None = None,
) -> DataFrame:
    """Add ``flag_col``: true exactly when the value of ``c`` is a key of ``dups``.

    NULL and '' are never duplicates. The flag is never NULL. Rows without a
    value stay out of the join, in which they would all meet in one task.
    """
    dup_key_col = dup_key_col or c
    d = _lookup(dups.select(F.col(dup_key_col).alias("__dup_key"), F.lit(True).alias("__is_dup")))
    has_value = F.coalesce(F.col(c) != F.lit(""), F.lit(False))
    joined = df.where(has_value).join(d, value_key(c, key, collation) == F.col("__dup_key"), "left")
    flagged = joined.withColumn(flag_col, F.coalesce(F.col("__is_dup"), F.lit(False))).drop(
        "__dup_key", "__is_dup"
    )
    return flagged.unionByName(df.where(~has_value).withColumn(flag_col, F.lit(False)))


def flag_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    flag_col: str = "in_group",
) -> DataFrame:
    """Add ``flag_col``: true exactly when the row's key tuple is a group of ``groups``."""
    keys = list(keys)
    g = _lookup(groups.select(*[F.col(k).alias(f"__g_{k}") for k in keys], F.lit(True).alias("__in")))
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"__g_{k}") for k in keys])
    joined = df.join(g, cond, "left")
    return joined.withColumn(flag_col, F.coalesce(F.col("__in"), F.lit(False))).drop(
        *[f"__g_{k}" for k in keys], "__in"
    )


def fuzzy_duplicates(
    df: DataFrame,
    c: str = "ws_name",
    key_col: str = "name_key",
) -> DataFrame:
    """Fold keys (case, spacing and accents ignored) held by two or more distinct spellings.

    Values are first collapsed to one row per raw spelling with its count,
    so the accent-folding UDF runs once per distinct spelling, not per row.
    """
    from cuvee.functions.text import fold, is_blank

    per_spelling = df.where(~is_blank(c)).groupBy(c).agg(F.count(F.lit(1)).alias("__n"))
    keyed = per_spelling.withColumn(key_col, fold(c))
    return (
        keyed.groupBy(key_col)
        .agg(
            F.sum("__n").alias("cnt"),
            F.count(F.lit(1)).alias("n_spellings"),
            F.sort_array(F.collect_list(c)).alias("spellings"),
        )
        .where(F.col("n_spellings") >= 2)
    )
