"""Food-pairing jobs: fill missing tag lists and report on the vocabulary.

The fill is a scan (id range and ``pairing IS NULL`` pushed to Parquet) and
one projection of array functions, so it runs without a shuffle. Reports
that count tags aggregate exploded tags with partial aggregation first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions import tags as tg
from cuvee.operators import changes as ch
from cuvee.operators import tags as ot

DEFAULT_START_ID = 0


def merged(
    wine: DataFrame,
    synonyms: DataFrame,
    exclusions: DataFrame,
    keep: tuple[str, ...] = (),
    vocab: tg.Vocabulary | None = None,
) -> DataFrame:
    """``(id, *keep, tags)``: both sources merged into one canonical list per row.

    ``vocab`` reuses a vocabulary already loaded, for example once per run of
    many batches.
    """
    vocab = vocab or tg.load_vocabulary(synonyms, exclusions)
    return wine.select("id", *keep, tg.merge_tags("vv_parings", "ws_paring", vocab).alias("tags"))


def fill_tags(
    wine: DataFrame,
    synonyms: DataFrame,
    exclusions: DataFrame,
    start_id: int | None = DEFAULT_START_ID,
    vocab: tg.Vocabulary | None = None,
) -> DataFrame:
    """``(id, tags, after)`` for every row with NULL ``pairing``; ``after`` is the stored JSON text."""
    rows = ch.unfilled(ch.key_range(wine, start_id, None), "pairing")
    m = merged(rows, synonyms, exclusions, vocab=vocab)
    return m.select("id", "tags", tg.encode_tags("tags").alias("after"))


def range_fill(synonyms: DataFrame, exclusions: DataFrame) -> Callable[[DataFrame, int | None, int | None], DataFrame]:
    """:func:`fill_tags` as a job over ``(wine, start_id, end_id)`` that loads the vocabulary once."""
    vocab = tg.load_vocabulary(synonyms, exclusions)
    return lambda wine, lo, hi: fill_tags(ch.key_range(wine, lo, hi), synonyms, exclusions, start_id=lo, vocab=vocab)


def encoded(wine: DataFrame, synonyms: DataFrame, exclusions: DataFrame) -> DataFrame:
    """``(id, pairing_json)`` for every row."""
    return merged(wine, synonyms, exclusions).select("id", tg.encode_tags("tags").alias("pairing_json"))


def preview_fill(
    wine: DataFrame, synonyms: DataFrame, exclusions: DataFrame, n: int = 3, start_id: int | None = DEFAULT_START_ID
) -> DataFrame:
    """The first ``n`` rows by id of a tag fill with their inputs, as the run log shows them."""
    rows = ch.first_n(ch.unfilled(ch.key_range(wine, start_id, None), "pairing"), n)
    m = merged(rows, synonyms, exclusions, keep=("vv_parings", "ws_paring"))
    return m.select("id", "vv_parings", "ws_paring", "tags", tg.encode_tags("tags").alias("after"))


def unfillable_tags(
    wine: DataFrame, synonyms: DataFrame, exclusions: DataFrame, start_id: int | None = DEFAULT_START_ID
) -> DataFrame:
    """Unfilled rows whose merged list is empty: id and the raw tag columns."""
    rows = ch.unfilled(ch.key_range(wine, start_id, None), "pairing")
    vocab = tg.load_vocabulary(synonyms, exclusions)
    return rows.where(tg.has_no_tags("vv_parings", "ws_paring", vocab)).select("id", "vv_parings", "ws_paring")


def tag_frequency(tags: DataFrame) -> DataFrame:
    """Rows per distinct merged tag; a list holds each tag once."""
    return tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_wines"))


def tag_cooccurrence(tags: DataFrame) -> DataFrame:
    """Rows per unordered pair of tags listed together, ``tag_a < tag_b`` by code point.

    Pairs come from each row's own list, which is bounded by the list length;
    counts are combined map-side before the shuffle.
    """
    s = F.array_sort(F.col("tags"))
    pairs = F.flatten(
        F.transform(s, lambda a, i: F.transform(F.slice(s, i + 2, F.size(s) + 1), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))))
    )
    # Lists of fewer than two tags yield no pairs; no filter on the list is
    # needed, which would otherwise re-evaluate the merge below the projection.
    return (
        tags.select(F.inline(pairs))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("n_wines"))
    )


def unmapped_tags(wine: DataFrame, synonyms: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Candidate keys matching no synonym and no exclusion, with occurrences and distinct rows.

    Counting distinct ids per key goes through (key, id) first, so a key held
    by most rows is spread over many tasks instead of one.
    """
    cands = ot.candidate_rows(wine).select("id", tg.tag_key("cand").alias("tag_key"))
    syn = tg.winning_synonyms(synonyms).select(F.col("key").alias("tag_key"))
    exc = tg.exclusion_keys(exclusions).select(F.col("key").alias("tag_key"))
    per_row = cands.groupBy("tag_key", "id").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy("tag_key").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("n_wines"))
    return per_key.join(syn, "tag_key", "left_anti").join(exc, "tag_key", "left_anti")


def top_unmapped_tags(unmapped: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent unmapped keys, ties by key, ranked 1..k."""
    order = [F.col("occurrences").desc(), F.col("tag_key").asc()]
    top = unmapped.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "tag_key", "occurrences", "n_wines"
    )


def synonym_conflicts(synonyms: DataFrame) -> DataFrame:
    """Entries shadowed by an earlier entry with the same key, and targets that are sources."""
    keyed = synonyms.select(
        "seq", "source", "target", tg.tag_key("source").alias("skey"), tg.tag_key("target").alias("tkey")
    )
    other = keyed.select(F.col("seq").alias("o_seq"), F.col("skey").alias("o_skey"))
    shadowed = (
        keyed.join(other, (F.col("skey") == F.col("o_skey")) & (F.col("o_seq") < F.col("seq")), "inner")
        .groupBy("seq", "source", "target")
        .agg(F.min("o_seq").alias("other_seq"))
        .withColumn("problem", F.lit("shadowed"))
    )
    chain = (
        keyed.join(other, F.col("tkey") == F.col("o_skey"), "inner")
        .groupBy("seq", "source", "target")
        .agg(F.min("o_seq").alias("other_seq"))
        .withColumn("problem", F.lit("chain"))
    )
    cols = ["seq", "problem", "source", "target", "other_seq"]
    return shadowed.select(*cols).unionByName(chain.select(*cols))


def synonym_usage(wine: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Per synonym entry, how many candidate occurrences it rewrites (0 when unused)."""
    per_key = (
        ot.candidate_rows(wine)
        .select(tg.tag_key("cand").alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    credited = tg.winning_synonyms(synonyms).join(per_key, "key", "inner").groupBy("seq").agg(F.sum("n").alias("uses"))
    return synonyms.join(credited, "seq", "left").select(
        "seq", "source", "target", F.coalesce(F.col("uses"), F.lit(0)).cast("bigint").alias("uses")
    )
