"""Jobs that write a new catalogue snapshot and publish it when complete.

The source table is never overwritten: each run writes a new version below an
output root and publishes it with a marker only after the write finished and
its checks passed (see :mod:`cuvee.sources.snapshots`). Checks run on metrics
observed during the write, so they cost no extra pass over the data. Each file
of a published catalogue holds a range of ids that no other file overlaps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions import tags as tg
from cuvee.functions import text as tx
from cuvee.operators import changes as ch
from cuvee.plans import labels as lb
from cuvee.plans import reports as rp
from cuvee.plans import resume as rs
from cuvee.plans import tags as tp
from cuvee.plans import updates as up
from cuvee.sources import ranges as rg
from cuvee.sources import snapshots as snap
from cuvee.sources.catalog import WINE_COLUMNS


def id_bounds(*tables: DataFrame) -> list[int]:
    """Bounds that spread the ids of all ``tables`` over files of about equal size."""
    ids = reduce(DataFrame.unionByName, [t.select("id") for t in tables])
    return rg.near_equal_ranges(ids, rg.file_count(ids))


def _reject_repeats(observed: dict) -> None:
    worst = observed.get("max_changes")
    if worst is not None and worst > 1:
        raise ch.DuplicateChangeError("change set holds an id more than once")


def apply_and_publish(base: DataFrame, changes: DataFrame, target: str, out_root: str) -> tuple[str, dict]:
    """Apply a change set to ``target`` and publish the result as a new snapshot.

    Fails, publishing nothing, when the change set holds an id twice.
    """
    applied = ch.apply_changes(base, changes, target)
    metrics = {
        "max_changes": F.max("__changes"),
        "rows": F.count(F.lit(1)),
        "written": F.count_if(F.col("__changes") > 0),
        "last_id": F.max(F.when(F.col("__changes") > 0, F.col("id"))),
    }
    return snap.write_and_publish(
        applied, out_root, metrics=metrics, check=_reject_repeats, drop=("__changes",), bounds=id_bounds(base)
    )


def enriched(wine: DataFrame, synonyms: DataFrame, exclusions: DataFrame, start_id: int = 0) -> DataFrame:
    """Both derived columns backfilled in one pass, each computed from the input row.

    The fill rules depend on the row alone, so with an inlined vocabulary the
    whole job is a projection: no join and no shuffle. ``__label_filled`` and
    ``__tags_filled`` mark the rows each fill selected.
    """
    selected = ch.key_range_condition(start_id, None)
    label_sel = selected & F.col("text_search").isNull()
    tags_sel = selected & F.col("pairing").isNull()
    vocab = tg.load_vocabulary(synonyms, exclusions)
    label = F.when(F.col("__label_filled"), tx.preferred("ws_name", "winery_name", "name")).otherwise(
        F.col("text_search")
    )
    # Name the merged list in its own projection so the encoder reuses it.
    staged = wine.select(
        "*",
        label_sel.alias("__label_filled"),
        tags_sel.alias("__tags_filled"),
        F.when(tags_sel, tg.merge_tags("vv_parings", "ws_paring", vocab)).alias("__tags"),
    )
    cols = {
        "text_search": label.alias("text_search"),
        "pairing": F.when(F.col("__tags_filled"), tg.encode_tags("__tags")).otherwise(F.col("pairing")).alias("pairing"),
    }
    return staged.select(*[cols.get(c, F.col(c)) for c in WINE_COLUMNS], "__label_filled", "__tags_filled")


FILLS = {"text_search": ("labels", "__label_filled"), "pairing": ("tags", "__tags_filled")}
ENRICH_REPORT = "column_name string, selected bigint, written bigint, null_results bigint, last_id bigint"


def enrich_and_publish(
    wine: DataFrame, synonyms: DataFrame, exclusions: DataFrame, out_root: str, bounds: list[int] | None = None
) -> tuple[str, dict]:
    """Backfill labels and tags and publish, with a report of what was selected and written per column.

    NULL results are written too; they are also counted on their own. The
    report is observed during the write and kept below ``out_root/_reports``,
    under the name of the snapshot, before that is published.
    """
    df = enriched(wine, synonyms, exclusions)
    metrics = {"rows": F.count(F.lit(1))}
    for target, (name, mark) in FILLS.items():
        filled = F.col(mark)
        metrics |= {
            f"{name}_selected": F.count_if(filled),
            f"{name}_written": F.count_if(filled),
            f"{name}_null": F.count_if(filled & F.col(target).isNull()),
            f"{name}_last_id": F.max(F.when(filled, F.col("id"))),
        }
    bounds = id_bounds(wine) if bounds is None else bounds
    path, seen = snap.write_snapshot(df, out_root, metrics=metrics, drop=tuple(m for _, m in FILLS.values()), bounds=bounds)
    figures = ("selected", "written", "null", "last_id")
    report = [(target, *(seen[f"{name}_{f}"] for f in figures)) for target, (name, _) in FILLS.items()]
    spark = wine.sparkSession
    snap.write_table(spark.createDataFrame(report, ENRICH_REPORT).coalesce(1), report_path(path))
    snap.publish(spark, out_root, path)
    return path, seen


def report_path(snapshot: str) -> str:
    """Where the report of the run that wrote ``snapshot`` lies."""
    root, version = snapshot.rsplit("/", 1)
    return f"{root}/_reports/{version}"


def resume_enrich_and_publish(
    wine: DataFrame, synonyms: DataFrame, exclusions: DataFrame, progress: str, out_root: str, batches: int = 8
) -> tuple[str, dict]:
    """Finish both fills from the batches committed below ``progress``, apply all of them, and publish.

    The report covers every part of the run, also those before a stop.
    """
    spark = wine.sparkSession
    fills = {
        "text_search": ("labels", lb.fill_labels, "id bigint, after string"),
        "pairing": ("tags", tp.range_fill(synonyms, exclusions), "id bigint, tags array<string>, after string"),
    }
    table, metrics, marks = wine, {"rows": F.count(F.lit(1))}, []
    for target, (name, job, schema) in fills.items():
        rs.run_batched(spark, wine, job, f"{progress}/{name}", batches)
        changes = rs.committed_changes(spark, f"{progress}/{name}", schema)
        marks.append(f"__{name}")
        table = ch.apply_changes(table, changes, target).withColumnRenamed("__changes", marks[-1])
        filled = F.count_if(F.col(marks[-1]) > 0)
        metrics |= {f"{name}_selected": filled, f"{name}_written": filled}
    metrics["max_changes"] = F.max(F.greatest(*marks))
    return snap.write_and_publish(table, out_root, metrics=metrics, check=_reject_repeats, drop=tuple(marks), bounds=id_bounds(wine))


def rebuild_and_publish(wine: DataFrame, out_root: str) -> tuple[str, dict]:
    """Write every rebuilt label into the catalogue and publish it with a run report.

    The report is taken from the written snapshot, before it is published, and
    kept below ``out_root/_reports``.
    """
    label = F.when(ch.key_range_condition(lb.DEFAULT_START_ID), F.col("label")).otherwise(F.col("text_search"))
    rebuilt = lb.unique_labels(wine).select(*[label.alias(c) if c == "text_search" else F.col(c) for c in WINE_COLUMNS])
    path, _ = snap.write_snapshot(rebuilt, out_root, bounds=id_bounds(wine))
    summary = rp.summarize_rebuild(wine.sparkSession.read.parquet(path))
    report = snap.write_table(summary.select("scanned", "matched", "updated", "last_id", "dup_names"), report_path(path))
    snap.publish(wine.sparkSession, out_root, path)
    return path, wine.sparkSession.read.parquet(report).first().asDict()


def merge_and_publish(wine: DataFrame, updates: DataFrame, out_root: str) -> tuple[str, dict]:
    """Quarantine invalid feed rows, merge the rest, publish the new catalogue."""
    snap.write_table(up.quarantine(updates), f"{out_root}/_quarantine/{snap.new_version()}")
    merged = up.merge_feed(wine, updates)
    rows = {"rows": F.count(F.lit(1))}
    return snap.write_and_publish(merged, f"{out_root}/catalogue", metrics=rows, bounds=id_bounds(wine, updates))


def refresh_and_publish(
    wine: DataFrame, updates: DataFrame, synonyms: DataFrame, exclusions: DataFrame, out_root: str
) -> tuple[str, dict]:
    """Merge the feed, then backfill labels and tags; only the final table is published.

    The merged but unfilled table is never written: the merge and the fill
    run as one plan.
    """
    snap.write_table(up.quarantine(updates), f"{out_root}/_quarantine/{snap.new_version()}")
    merged = up.merge_feed(wine, updates)
    return enrich_and_publish(merged, synonyms, exclusions, f"{out_root}/catalogue", bounds=id_bounds(wine, updates))


def publish_by_id_range(wine: DataFrame, out_root: str, workers: int = 4) -> tuple[str, DataFrame]:
    """Publish the catalogue unchanged, in one id range per worker, with a report of each range.

    No worker gets over one row more than another, however the ids are spread,
    and no file holds rows of two workers. The report is taken from the
    written files before they are published.
    """
    files = -(-rg.file_count(wine) // workers)
    bounds = rg.equal_ranges(wine, files * workers)
    path, _ = snap.write_snapshot(wine.select(WINE_COLUMNS), out_root, bounds=bounds)
    written = wine.sparkSession.read.parquet(path)
    worker = (rg.range_of("id", bounds[files - 1 :: files]) + 1).alias("worker")
    report = written.groupBy(worker).agg(
        F.min("id").alias("min_id"), F.max("id").alias("max_id"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("text_search").isNull()).alias("n_unfilled_labels"), F.count_if(F.col("pairing").isNull()).alias("n_unfilled_tags"),
    )
    snap.write_table(report, report_path(path))
    snap.publish(wine.sparkSession, out_root, path)
    return path, wine.sparkSession.read.parquet(report_path(path))
