"""Search-label jobs: fill missing labels, rebuild all labels, repair duplicate groups.

Each job returns a change set ``DataFrame[id, (source,) (before,) after]``;
:mod:`cuvee.plans.publish` applies one to a catalogue snapshot, and a dry run
simply does not apply it.

Plans:

* fill: scan with the id range and ``text_search IS NULL`` pushed to the
  Parquet reader, then one projection. No shuffle.
* rebuild: repeated preferred names are aggregated over the whole table (a
  partial count per partition, then one shuffle of distinct names), then
  joined back to the in-range rows on the raw name.
* repair: duplicate key triples aggregated the same way and joined back on
  the triple.

Duplicate sets are always computed over the whole table, before any id
filter, so a row inside a range sees duplicates that lie outside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions import text as tx
from cuvee.operators import changes as ch
from cuvee.operators import duplicates as dup

DEFAULT_START_ID = 0


def fill_labels(wine: DataFrame, start_id: int | None = DEFAULT_START_ID, end_id: int | None = None) -> DataFrame:
    """Labels for rows whose ``text_search`` is NULL, inside ``(start_id, end_id]``.

    ``after`` is the normalised preferred name when present, else producer
    plus product name; NULL when all three are blank, so such rows stay
    unfilled and are selected again next run.
    """
    rows = ch.unfilled(ch.key_range(wine, start_id, end_id), "text_search")
    return rows.select("id", tx.preferred("ws_name", "winery_name", "name").alias("after"))


def unique_labels(
    wine: DataFrame,
    start_id: int | None = None,
    end_id: int | None = None,
    key: str | None = None,
    collation: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Rows of ``(start_id, end_id]`` with ``ws_name_dup``, ``source`` and ``label``.

    A preferred name is used only when it is not blank and not repeated in
    the whole table; ``key='lower'`` or ``collation`` widen what counts as a
    repeat. ``limit`` keeps the first N rows by id.
    """
    names = dup.duplicate_values(wine, "ws_name", key=key, collation=collation, key_col="__name_key")
    return label_rows(ch.first_n(ch.key_range(wine, start_id, end_id), limit), names, key, collation, "__name_key")


def label_rows(rows: DataFrame, repeated: DataFrame, key: str | None = None, collation: str | None = None, name: str = "ws_name") -> DataFrame:
    """``rows`` with ``ws_name_dup``, ``source`` and ``label``, given the repeated names in the column ``name``."""
    flagged = dup.flag_duplicates(rows, repeated, "ws_name", "ws_name_dup", key=key, collation=collation, dup_key_col=name)
    source = tx.unique_source("ws_name", "ws_name_dup")
    return flagged.withColumn("source", source).withColumn(
        "label", tx.unique_label("ws_name", "winery_name", "name", "source")
    )


def rebuild_labels(
    wine: DataFrame,
    start_id: int | None = DEFAULT_START_ID,
    end_id: int | None = None,
    limit: int | None = None,
    key: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Every in-range row relabelled, keeping rows whose value does not change.

    ``limit`` keeps the first N rows by id (a dry-run preview); the duplicate
    names are still counted over the whole table.
    """
    rows = unique_labels(wine, start_id, end_id, key=key, collation=collation, limit=limit).select(
        "id", "source", F.col("text_search").alias("before"), F.col("label").alias("after")
    )
    return ch.first_n(rows, limit)


def repair_duplicate_groups(
    wine: DataFrame,
    start_id: int | None = DEFAULT_START_ID,
    end_id: int | None = None,
    min_count: int | None = None,
    max_count: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Members of duplicate (winery_name, ws_name, ws_url) groups relabelled from producer plus name.

    Group sizes count the whole table; the band and the id range only choose
    which members are relabelled. ``limit`` keeps the first N members by id.
    """
    groups = dup.duplicate_groups(wine, dup.GROUP_KEYS, min_count=min_count, max_count=max_count)
    members = dup.group_members(ch.key_range(wine, start_id, end_id), groups)
    rows = members.select(
        "id",
        F.lit(tx.SOURCE_FORCE).alias("source"),
        F.col("text_search").alias("before"),
        tx.compose("winery_name", "name").alias("after"),
    )
    return ch.first_n(rows, limit)


def effective_changes(changes: DataFrame) -> DataFrame:
    """Rows of a change set whose ``after`` differs from ``before`` (NULL equals NULL)."""
    return changes.where(ch.changed())


def label_collisions(changes: DataFrame) -> DataFrame:
    """Non-NULL labels a change set gives to two or more rows, with their ids.

    Collapsing to (label, id) lists keeps one row per label; a label shared by
    a hot group costs one array per label, built from per-partition partial
    lists.
    """
    return (
        changes.where(F.col("after").isNotNull())
        .groupBy(F.col("after").alias("label"))
        .agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") > 1)
    )


def label_source_counts(changes: DataFrame) -> DataFrame:
    """Per provenance: rows, NULL results and effective changes."""
    return changes.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("after").isNull()).alias("n_null"),
        F.count_if(ch.changed()).alias("n_changed"),
    )


def unfillable_labels(wine: DataFrame, start_id: int | None = DEFAULT_START_ID) -> DataFrame:
    """Unfilled rows whose label stays NULL: ws_name, winery_name and name all blank."""
    rows = ch.unfilled(ch.key_range(wine, start_id, None), "text_search")
    return rows.where(tx.is_blank("ws_name") & tx.is_blank("winery_name") & tx.is_blank("name")).select(
        "id", "winery_name", "name", "ws_name"
    )
