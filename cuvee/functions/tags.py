"""Tag-list rules as Spark array expressions.

A tag list arrives as comma text; commas inside round brackets do not split.
The split, the vocabulary lookup, the exclusion test, the case-insensitive
de-duplication and the JSON encoding are all higher-order array functions
evaluated in the JVM, one row at a time, with no shuffle.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.text import is_blank, norm, strip_ws

# Pieces of a tag list: a bracket, a comma, or a run of anything else.
PIECES = r"[(),]|[^(),]+"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _state(tokens: Column, cur: Column, depth: Column) -> Column:
    return F.struct(tokens.alias("tokens"), cur.alias("cur"), depth.alias("depth"))


def split_list(c, strip: bool = True) -> Column:
    """Split on commas at bracket depth 0; strip each token; drop empty tokens.

    '(' raises the depth, ')' lowers it but never below 0, and an unclosed
    '(' keeps the rest of the text in one token. Quotes and other brackets
    are ordinary characters. Lists without '(' take the plain split.
    ``strip=False`` returns the raw pieces, blank ones included, for callers
    that normalise every token anyway.
    """
    text = F.coalesce(_col(c), F.lit(""))
    pieces = F.regexp_extract_all(text, F.lit(PIECES), 0)

    def step(acc, p):
        return (
            F.when(p == "(", _state(acc["tokens"], F.concat(acc["cur"], p), acc["depth"] + 1))
            .when(p == ")", _state(acc["tokens"], F.concat(acc["cur"], p), F.greatest(acc["depth"] - 1, F.lit(0))))
            .when((p == ",") & (acc["depth"] == 0), _state(F.array_append(acc["tokens"], acc["cur"]), F.lit(""), F.lit(0)))
            .otherwise(_state(acc["tokens"], F.concat(acc["cur"], p), acc["depth"]))
        )

    folded = F.aggregate(
        pieces,
        _state(_empty(), F.lit(""), F.lit(0)),
        step,
        lambda acc: F.array_append(acc["tokens"], acc["cur"]),
    )
    raw = F.when(text.contains("("), folded).otherwise(F.split(text, ",", -1))
    if not strip:
        return raw
    return F.filter(F.transform(raw, strip_ws), lambda t: t != F.lit(""))


def tag_key(c) -> Column:
    """Comparison key of a tag: lower-cased, whitespace-normalised."""
    return F.lower(norm(c))


@dataclass
class Vocabulary:
    """Canonical tag map and exclusion keys, inlined in the plan.

    ``mapping`` maps tag keys to the normalised canonical tag of the entry
    with the smallest ``seq``.
    """

    mapping: dict[str, str]
    excluded: list[str] = field(default_factory=list)

    def lookup(self, key: Column) -> Column:
        """The canonical tag of a key, or NULL.

        Spark searches a map entry by entry, so the entries are dealt into small
        maps by a checksum of their key, and the time per tag doesn't grow with
        the vocabulary.
        """
        buckets: list[dict[str, str]] = [{} for _ in range(len(self.mapping) // 4 + 1)]
        for source, target in self.mapping.items():
            buckets[zlib.crc32(source.encode()) % len(buckets)][source] = target
        # One literal however many entries there are; it is folded to maps before the job starts.
        maps = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,string>>")
        return F.try_element_at(F.get(maps, (F.crc32(key) % len(buckets)).cast("int")), key)


def winning_synonyms(synonyms: DataFrame) -> DataFrame:
    """One row per source key: the entry with the smallest seq, target normalised."""
    keyed = synonyms.select(
        tag_key("source").alias("key"),
        F.col("seq"),
        norm("target").alias("target"),
    )
    return keyed.groupBy("key").agg(F.min_by(F.struct("seq", "target"), "seq").alias("w")).select(
        "key", F.col("w.seq").alias("seq"), F.col("w.target").alias("target")
    )


def exclusion_keys(exclusions: DataFrame) -> DataFrame:
    return exclusions.select(tag_key("tag").alias("key")).distinct()


def load_vocabulary(synonyms: DataFrame, exclusions: DataFrame) -> Vocabulary:
    """The whole vocabulary, to be inlined into plans.

    It is written by hand and does not grow with the catalogue.
    """
    return Vocabulary(
        mapping={r["key"]: r["target"] for r in winning_synonyms(synonyms).collect()},
        excluded=sorted(r["key"] for r in exclusion_keys(exclusions).collect()),
    )


def canonical(c, vocab: Vocabulary, normalised: bool = False) -> Column:
    """The canonical spelling of one tag, or the tag normalised when unmapped.

    ``normalised`` says the tag is already whitespace-normalised.
    """
    t = _col(c) if normalised else norm(c)
    return F.coalesce(vocab.lookup(F.lower(t)), t)


def is_excluded(c, vocab: Vocabulary, normalised: bool = False) -> Column:
    """True when the tag's key is on the exclusion list.

    ``normalised`` says the tag is already whitespace-normalised (as every
    :func:`canonical` result is), which saves a regex pass.
    """
    if not vocab.excluded:
        return F.lit(False)
    key = F.lower(_col(c)) if normalised else tag_key(c)
    return key.isin(vocab.excluded)


def candidates(vv, ws, strip: bool = True) -> Column:
    """Split tokens of the list column, then the single-tag column unsplit unless blank.

    With ``strip=False`` the list tokens are raw and may be blank; a caller
    that maps them through :func:`canonical` gets '' for those and drops them.
    """
    single = F.when(~is_blank(ws), F.array(_col(ws))).otherwise(_empty())
    return F.concat(split_list(vv, strip), single)


def dedupe_ci(arr: Column, tag=lambda x: x, element_type: str = "string") -> Column:
    """Keep the first element per lower-cased ``tag(x)``, in order.

    The empty accumulator is a typed literal: deriving it from ``arr`` would
    copy the whole expression that produces ``arr`` into the plan.
    """
    init = F.struct(
        F.array().cast(f"array<{element_type}>").alias("out"),
        _empty().alias("seen"),
    )

    def step(acc, x):
        k = F.lower(tag(x))
        return F.when(F.array_contains(acc["seen"], k), acc).otherwise(
            F.struct(F.array_append(acc["out"], x).alias("out"), F.array_append(acc["seen"], k).alias("seen"))
        )

    return F.aggregate(arr, init, step, lambda acc: acc["out"])


def has_no_tags(vv, ws, vocab: Vocabulary) -> Column:
    """True when no candidate survives mapping and exclusion, so the merged list is empty.

    Cheaper than building the list, and safe to use as a filter: a filter on
    the merged list itself would be pushed below the projection and evaluate
    the merge twice.
    """
    return F.forall(
        candidates(vv, ws, strip=False),
        lambda x: (canonical(x, vocab) == F.lit("")) | is_excluded(canonical(x, vocab), vocab, normalised=True),
    )


def merge_tags(vv, ws, vocab: Vocabulary) -> Column:
    """Ordered canonical tags of both sources, distinct ignoring case, never NULL."""
    # Normalising strips every candidate too, so the split skips its own strip;
    # blank pieces become '' and are dropped.
    tidy = F.transform(candidates(vv, ws, strip=False), norm)
    mapped = F.transform(tidy, lambda x: canonical(x, vocab, normalised=True))
    kept = F.filter(mapped, lambda x: (x != F.lit("")) & ~is_excluded(x, vocab, normalised=True))
    return F.coalesce(dedupe_ci(kept), _empty())


def json_item(x: Column) -> Column:
    """One string as a JSON string literal, non-ASCII characters kept literal."""
    j = F.to_json(F.array(x))
    return F.substr(j, F.lit(2), F.length(j) - 2)


def encode_tags(tags) -> Column:
    """'[' + JSON strings joined by ', ' + ']'; NULL for an empty list."""
    t = _col(tags)
    body = F.array_join(F.transform(t, json_item), ", ")
    return F.when(F.size(t) > 0, F.concat(F.lit("["), body, F.lit("]")))
