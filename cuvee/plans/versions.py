"""What the catalogue held at any moment, and what a merged feed changes for a search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions import text as tx
from cuvee.plans import publish as pb
from cuvee.plans import updates as up
from cuvee.session import staged
from cuvee.sources.catalog import SOURCE_COLUMNS


def catalogue_versions(wine: DataFrame, updates: DataFrame) -> DataFrame:
    """``(id, version, op, valid_from, valid_to, *source columns)``: each state an entry went through.

    An entry of ``wine`` starts as ``stored``, without a time. Valid changes
    follow by change time; of several at one time the largest change id counts.
    A change that alters nothing starts no version: it leaves the state of the
    change before it, so comparing neighbours is enough. ``valid_to`` is NULL
    for the latest version.
    """
    values = F.struct(*SOURCE_COLUMNS)
    stored = wine.select("id", F.lit("stored").alias("op"), F.lit(None).cast("timestamp").alias("valid_from"), values.alias("v"))
    fed = up.valid(updates).groupBy("id", F.col("changed_at").alias("valid_from")).agg(F.max_by(F.struct("op", values.alias("v")), "change_id").alias("c"))
    nothing = F.struct(*[F.lit(None).cast("string").alias(c) for c in SOURCE_COLUMNS])
    changes = fed.select("id", "c.op", "valid_from", F.when(F.col("c.op") == "upsert", F.col("c.v")).otherwise(nothing).alias("v"))

    by_time = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    seen = stored.unionByName(changes).select("*", F.lag(F.struct("op", "v")).over(by_time).alias("last"))
    there = F.coalesce(F.col("last.op") != "delete", F.lit(False))
    altered = F.when(F.col("op") == "delete", there).otherwise(~there | ~F.col("v").eqNullSafe(F.col("last.v")))
    return seen.where(altered).select(
        "id", F.row_number().over(by_time).cast("bigint").alias("version"), "op", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "v.*"
    )


def _searchable() -> Column:
    return F.col("deleted_at").isNull() & ~tx.is_blank("text_search")


def search_changes(wine: DataFrame, updates: DataFrame, synonyms: DataFrame, exclusions: DataFrame) -> DataFrame:
    """``(id, action, text_search, pairing)``: what a search index must add, replace or remove.

    The index holds entries that aren't deleted and have a label. It is brought
    from ``wine`` to the catalogue with the feed merged and both derived columns
    refilled. Only entries that the feed names or that lack a derived value can
    differ, so only those are merged and compared.
    """
    winners = staged(up.latest(updates, with_values=True), "feed-winners")
    named = winners.select("id", F.lit(True).alias("named"))
    open_rows = wine.join(named, "id", "left").where("named or text_search is null or pairing is null").select(wine.columns)
    open_rows = staged(open_rows, "entries-to-refresh")
    entry = F.struct("text_search", "pairing")
    old = open_rows.where(_searchable()).select("id", entry.alias("old"))
    new = pb.enriched(up.merge(open_rows, winners), synonyms, exclusions).where(_searchable()).select("id", entry.alias("new"))
    action = F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "remove").otherwise("replace")
    differing = old.join(new, "id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select("id", action.alias("action"), "new.text_search", "new.pairing")
