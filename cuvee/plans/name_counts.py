"""Rows per preferred name, stored with the catalogue and kept current from the change feed.

Whether a preferred name is repeated decides the label of every row that holds
it. Counting the names takes a pass over the whole catalogue; the stored counts
replace it by the few additions and removals that a feed brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.plans import updates as up
from cuvee.session import staged
from cuvee.sources import snapshots as snap


class StaleCountsError(ValueError):
    """The stored counts belong to another version of the catalogue."""


def count_names(wine: DataFrame) -> DataFrame:
    """``(ws_name, cnt)`` for every raw name that is neither NULL nor ''."""
    return wine.where("ws_name <> ''").groupBy("ws_name").agg(F.count(F.lit(1)).alias("cnt"))


def upserts(updates: DataFrame) -> DataFrame:
    """The winning upserts of the feed with their new values. Deletes leave a row's name as it is."""
    return staged(up.latest(updates, with_values=True).where("op = 'upsert'").drop("n_changes"), "feed-upserts")


def name_changes(wine: DataFrame, changed: DataFrame) -> DataFrame:
    """``(ws_name, gained)`` for every name that a changed row had or gets; 0 where both even out."""
    had = wine.select("id", "ws_name").join(changed.select("id"), "id", "left_semi").select("ws_name", F.lit(-1).alias("n"))
    moves = had.unionByName(changed.select("ws_name", F.lit(1).alias("n"))).where("ws_name <> ''")
    return moves.groupBy("ws_name").agg(F.sum("n").alias("gained"))


def stored_counts(wine: DataFrame, store: str) -> DataFrame:
    """The counts last published below ``store``; the whole catalogue is counted only if there are none."""
    path = snap.current_version(wine.sparkSession, store)
    if path is None:
        return count_names(wine)
    return wine.sparkSession.read.parquet(path).where("cnt > 0").select("ws_name", "cnt")


def update_counts(wine: DataFrame, updates: DataFrame, store: str) -> DataFrame:
    """``(ws_name, old_cnt, cnt)``: every name's rows before and after the feed, published below ``store``.

    The next run, on the catalogue with the feed merged in, starts from them.
    Counts that would fall below 0 were stored for another catalogue; the run
    then fails and publishes nothing.
    """
    old = stored_counts(wine, store).withColumnRenamed("cnt", "old_cnt")
    gained = name_changes(wine, upserts(updates))
    before = F.coalesce("old_cnt", F.lit(0))
    counts = old.join(gained, "ws_name", "full_outer").select(
        "ws_name", before.alias("old_cnt"), (before + F.coalesce("gained", F.lit(0))).alias("cnt")
    )

    def check(observed: dict) -> None:
        if (observed["least"] or 0) < 0:
            raise StaleCountsError(f"the name counts below {store} were stored for another catalogue")

    path, _ = snap.write_and_publish(counts, store, metrics={"least": F.min("cnt")}, check=check)
    return wine.sparkSession.read.parquet(path)
