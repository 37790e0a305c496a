"""Label history: what each run changed, undoing the latest run, and labels outdated by the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.operators import changes as ch
from cuvee.plans import labels as lb
from cuvee.plans import name_counts as nc
from cuvee.session import staged


def _published(runs: DataFrame) -> DataFrame:
    return runs.where("published_at is not null").select("run_id", F.col("published_at").alias("set_at"))


def label_history(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``(id, run_id, label, set_at, replaced_at)``: one row for each published run that changed an entry's label.

    Entries start without a label. A snapshot that lacks an entry changes
    nothing. Each window holds one entry's runs, so no entry piles up.
    """
    order = Window.partitionBy("id").orderBy("set_at", "run_id")
    seen = snapshots.join(_published(runs), "run_id").withColumn("before", F.lag("text_search").over(order))
    changed = seen.where(~F.col("text_search").eqNullSafe(F.col("before")))
    return changed.select(
        "id", "run_id", F.col("text_search").alias("label"), "set_at", F.lead("set_at").over(order).alias("replaced_at")
    )


def undo_last_run(wine: DataFrame, runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``(id, before, after)``: the labels that the latest published run replaced, given back.

    Entries relabelled since that run are left alone.
    """
    last = _published(runs).orderBy(F.desc("set_at"), F.desc("run_id")).limit(1).select("run_id")
    order = Window.partitionBy("id").orderBy("set_at", "run_id")
    history = label_history(runs, snapshots).withColumn("after", F.lag("label").over(order))
    undone = history.join(last, "run_id").select("id", "label", "after")
    current = wine.select("id", F.col("text_search").alias("before"))
    return current.join(undone, "id").where(F.col("before").eqNullSafe(F.col("label"))).select("id", "before", "after")


def relabel_after_updates(wine: DataFrame, updates: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """``(id, source, before, after)``: every entry whose right label the change feed alters.

    A changed name can make another entry's name unique or repeated. So besides
    the entries that the feed changes, only those are compared whose name goes
    from one row to several or back. ``counts`` are the stored rows per name
    (:func:`cuvee.plans.name_counts.stored_counts`); without them the names that
    the feed touches are counted.
    """
    changed = nc.upserts(updates)
    gained = staged(nc.name_changes(wine, changed), "name-changes")
    if counts is None:
        counts = nc.count_names(wine.join(gained.select("ws_name").hint("rebalance"), "ws_name", "left_semi"))
    old = F.coalesce("cnt", F.lit(0))
    names = gained.join(counts, "ws_name", "left").select("ws_name", (old > 1).alias("was"), (old + F.col("gained") > 1).alias("is"))
    names = staged(names.where("was or is"), "repeated-names")

    columns = ["id", "winery_name", "name", "ws_name"]
    turned = names.where("was <> is").select("ws_name").hint("rebalance")
    others = wine.select(columns).join(turned, "ws_name", "left_semi").join(changed.select("id"), "id", "left_anti")
    now = staged(changed.select(columns).unionByName(others.select(columns)).where("id > 0"), "rows-to-relabel")
    earlier = wine.select(columns).join(now.select("id"), "id", "left_semi")
    after = lb.label_rows(now, names.where("is")).select("id", "source", F.col("label").alias("after"))
    before = lb.label_rows(earlier, names.where("was")).select("id", F.col("label").alias("before"))
    return after.join(before, "id", "left").where(ch.changed()).select("id", "source", "before", "after")
