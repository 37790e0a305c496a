"""Tag pipelines over whole tables: one row per tag, or one list per row.

The vocabulary is inlined into the plan, so none of these shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions import tags as tg

ENTRY_TYPE = "struct<pos:int,tag:string>"


def split_rows(wine: DataFrame, list_col: str = "vv_parings") -> DataFrame:
    """One row per kept token of the list column: id, pos (1-based), tag."""
    return wine.select("id", F.posexplode(tg.split_list(list_col)).alias("p", "tag")).select(
        "id", (F.col("p") + 1).alias("pos"), "tag"
    )


def _entries(list_col: str, vocab: tg.Vocabulary):
    """Split tokens as struct(pos, tag, excluded) with the canonical spelling."""
    return F.transform(
        tg.split_list(list_col),
        lambda x, i: F.struct(
            (i + 1).alias("pos"),
            tg.canonical(x, vocab).alias("tag"),
        ),
    )


def canonical_rows(wine: DataFrame, vocab: tg.Vocabulary, list_col: str = "vv_parings") -> DataFrame:
    """Each split token mapped to the canonical vocabulary; same id and pos."""
    return wine.select("id", F.inline(_entries(list_col, vocab)))


def excluded_rows(wine: DataFrame, vocab: tg.Vocabulary, list_col: str = "vv_parings") -> DataFrame:
    """Canonical tokens minus excluded tags; positions keep their split numbering."""
    kept = F.filter(_entries(list_col, vocab), lambda e: ~tg.is_excluded(e["tag"], vocab, normalised=True))
    return wine.select("id", F.inline(kept))


def deduped_rows(wine: DataFrame, vocab: tg.Vocabulary, list_col: str = "vv_parings") -> DataFrame:
    """Kept tokens without '' and without later case-insensitive repeats."""
    kept = F.filter(
        _entries(list_col, vocab),
        lambda e: (e["tag"] != F.lit("")) & ~tg.is_excluded(e["tag"], vocab, normalised=True),
    )
    return wine.select("id", F.inline(tg.dedupe_ci(kept, tag=lambda e: e["tag"], element_type=ENTRY_TYPE)))


def candidate_rows(wine: DataFrame, list_col: str = "vv_parings", single_col: str = "ws_paring") -> DataFrame:
    """Every candidate occurrence: split tokens, then the single-tag column unless blank."""
    return wine.select("id", F.posexplode(tg.candidates(list_col, single_col)).alias("pos", "cand"))
