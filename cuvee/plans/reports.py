"""Run reports and catalogue profiles.

Each report is one aggregation over a change set or the catalogue; one-row
reports use global aggregates, whose partial results are combined in a single
small final task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions import text as tx
from cuvee.operators import changes as ch
from cuvee.operators import duplicates as dup
from cuvee.plans import labels as lb

TEXT_COLUMNS = ["winery_name", "name", "ws_name", "ws_url", "text_search", "vv_parings", "ws_paring", "pairing"]


def summarize_rebuild(wine: DataFrame, start_id: int | None = lb.DEFAULT_START_ID) -> DataFrame:
    """One row: scanned, matched, updated, last_id, dup_names and the count per provenance.

    Unchanged and NULL results count as updated, as they are written too.
    The duplicate-name count covers the whole table, so it is taken from the
    flagged full table in the same pass.
    """
    flagged = lb.unique_labels(wine)
    in_range = ch.key_range_condition(start_id, None)
    return flagged.agg(
        F.count_if(in_range).alias("scanned"),
        F.count_if(in_range).alias("matched"),
        F.count_if(in_range).alias("updated"),
        F.max(F.when(in_range, F.col("id"))).alias("last_id"),
        F.count_distinct(F.when(F.col("ws_name_dup"), F.col("ws_name"))).alias("dup_names"),
        F.count_if(in_range & (F.col("source") == tx.SOURCE_WS_NAME)).alias("from_ws_name"),
        F.count_if(in_range & (F.col("source") == tx.SOURCE_DUP)).alias("from_dup"),
        F.count_if(in_range & (F.col("source") == tx.SOURCE_BLANK)).alias("from_blank"),
    )


def summarize_repair_limited(wine: DataFrame, limit: int, start_id: int | None = lb.DEFAULT_START_ID) -> DataFrame:
    """One row for a duplicate-group repair stopped after ``limit`` matched rows.

    ``scanned`` counts every in-range row up to the row that reached the
    limit (or the whole range when the limit was not reached). The limited run
    and the number of groups are scalar subqueries of one lazy plan.
    """
    limited = lb.repair_duplicate_groups(wine, start_id=start_id, limit=limit)
    matched = F.count(F.lit(1))
    stop = limited.agg(matched.alias("matched"), F.when((matched == limit) & (F.lit(limit) > 0), F.max("id")).alias("last_id"))
    last_id, updated = stop.select("last_id").scalar(), stop.select("matched").scalar()
    return ch.key_range(wine, start_id, None).agg(
        F.count_if(F.col("id") <= F.coalesce(last_id, F.col("id"))).alias("scanned"),
        updated.alias("matched"),
        updated.alias("updated"),
        F.coalesce(last_id, F.max("id")).alias("last_id"),
        dup.duplicate_groups(wine).agg(F.count(F.lit(1))).scalar().alias("groups"),
    )


def summarize_fill_labels(changes: DataFrame) -> DataFrame:
    """One row: rows selected and written (NULL results included), NULL results, last id."""
    return changes.agg(
        F.count(F.lit(1)).alias("selected"),
        F.count(F.lit(1)).alias("written"),
        F.count_if(F.col("after").isNull()).alias("null_results"),
        F.max("id").alias("last_id"),
    )


def summarize_fill_tags(changes: DataFrame, print_limit: int = 3) -> DataFrame:
    """One row: rows read and saved, empty results, failures, rows shown, last id."""
    return changes.agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.lit(1)).alias("saved"),
        F.count_if(F.size("tags") == 0).alias("null_results"),
        F.lit(0).cast("bigint").alias("failed"),
        F.least(F.count(F.lit(1)), F.lit(print_limit).cast("bigint")).alias("printed"),
        F.max("id").alias("last_id"),
    )


def blank_profile(wine: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Per text column: NULL, empty, whitespace-only and badly spaced values, and the longest length.

    One pass: all counts are conditional aggregates of a single global
    aggregation, unpivoted afterwards.
    """
    aggs = []
    for c in columns:
        col = F.col(c)
        space_only = (col != F.lit("")) & col.rlike(r"\A" + tx.WS + r"+\z")
        padded = ~tx.is_blank(c) & (tx.norm(c) != col)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col == F.lit("")).alias(f"{c}__empty"),
            F.count_if(space_only).alias(f"{c}__space"),
            F.count_if(padded).alias(f"{c}__padded"),
            F.max(F.length(col)).alias(f"{c}__max"),
        ]
    wide = wine.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").alias("n_null"),
            F.col(f"{c}__empty").alias("n_empty"),
            F.col(f"{c}__space").alias("n_space_only"),
            F.col(f"{c}__padded").alias("n_padded"),
            F.col(f"{c}__max").cast("int").alias("max_chars"),
        )
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_rate_by_winery(wine: DataFrame) -> DataFrame:
    """Per raw producer: rows, duplicate-group members, rows with repeated names, soft-deleted rows."""
    groups = dup.duplicate_groups(wine)
    names = dup.duplicate_values(wine, "ws_name", key_col="__name_key")
    named = dup.flag_duplicates(wine, names, "ws_name", "__dup_name", dup_key_col="__name_key")
    flagged = dup.flag_groups(named, groups, flag_col="__in_group")
    return flagged.groupBy("winery_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("__in_group")).alias("n_group_rows"),
        F.count_if(F.col("__dup_name")).alias("n_dup_name_rows"),
        F.count_if(F.col("deleted_at").isNotNull()).alias("n_deleted"),
    )


def duplicate_group_report(wine: DataFrame) -> DataFrame:
    """Per duplicate group: size, member ids ascending, soft-deleted members, distinct candidate labels."""
    groups = dup.duplicate_groups(wine)
    members = dup.group_members(wine, groups)
    return members.groupBy(*dup.GROUP_KEYS).agg(
        F.first("group_size").alias("cnt"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.count_if(F.col("deleted_at").isNotNull()).alias("n_deleted"),
        F.sort_array(F.collect_set(tx.compose("winery_name", "name"))).alias("labels"),
    )


def duplicate_size_histogram(wine: DataFrame) -> DataFrame:
    """Duplicate groups and their rows per group size, to choose a repair band."""
    groups = dup.duplicate_groups(wine)
    return groups.groupBy(F.col("cnt").alias("group_size")).agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("cnt").alias("n_rows")
    )
