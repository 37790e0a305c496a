"""Score documents by how much more a target domain would expect them than the corpus at large.

Two word-pair models are counted over all documents: one over the target
documents, one over everything. They share one vocabulary and one smoothing, so
the difference of their losses on a word reflects the domains alone. A
document's score is its mean difference per word; the lower, the closer to the
target.

Every word and pair counts, however rare. A document's own words are left out
of the counts that it is scored with, or else rare words would only tell
whether the document itself is in the target.

The counts can outgrow any machine, so they are never in one place:

1. Documents are packed into batches, as word numbers with a list of word keys.
   Only their ids are then looked up among the target documents, not their texts.
2. Each batch asks for the counts of its distinct words and pairs, with its own
   counts of them. The keys are cut into ranges, and each range is summed up on
   its own. A word that is everywhere is asked for once per batch.
3. Each batch meets its answers, and its documents are scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.tables import read, text_or_empty
from cuvee.session import staged

# Weight of the pair estimate against that of the word alone.
PAIR_WEIGHT = 0.7
# Running words of a batch.
BATCH_WORDS = 1 << 19
# Key ranges at least, and running words per range from which on there are more.
RANGES = 1 << 11
RANGE_WORDS = 1 << 22

# The word before the first one. Keys of words are even, those of pairs odd.
START = np.uint64(0)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordKeys(dict):
    """The key of each word, computed when first asked for; starts anew when full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 250_000:
            self.clear()
        key = self[word] = int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little") & ~1
        return key


def _planes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on: the upper ones compress to nothing."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _packed(docs: list[str], found: list[np.ndarray]) -> pd.DataFrame:
    """One batch as a row; frequent words get small numbers."""
    words, at, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    return pd.DataFrame({
        "ids": [docs], "lengths": [[len(f) for f in found]],
        "words": [words[order].tobytes()], "text": [zlib.compress(_planes(rank[at]), 1)],
    })


def _unpacked(lengths: np.ndarray, places: np.ndarray | None, words: bytes, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(lengths, wanted, keys)``: the keys of all pairs, then those of all words, then a start for each text that has words.

    ``places`` are those of the target documents in the batch; ``wanted`` is 1 there.
    """
    lengths = np.asarray(lengths, np.int64)
    wanted = np.zeros_like(lengths)
    if places is not None:
        wanted[np.asarray(places, np.int64)] = 1
    second = np.frombuffer(words, np.uint64)[_numbers(zlib.decompress(text), np.uint32)]
    first, begins = np.roll(second, 1), (np.cumsum(lengths) - lengths)[lengths > 0]
    first[begins] = START
    return lengths, wanted, np.concatenate([(first * _FACTOR + second) | np.uint64(1), second, np.full(len(begins), START)])


def _losses(lengths: np.ndarray, wanted: np.ndarray, keys: np.ndarray, counts: list[np.ndarray], sums: list[int], size: int) -> list[np.ndarray]:
    """Per text that has words, the mean loss of each model; ``counts`` are in the order of the distinct keys."""
    filled = lengths > 0
    lengths, wanted, n = lengths[filled], wanted[filled], int(lengths.sum())
    begins, texts = np.cumsum(lengths) - lengths, np.arange(len(lengths))
    text = np.repeat(texts, lengths)
    distinct, at = np.unique(keys, return_inverse=True)
    _, place, repeats = np.unique(np.concatenate([text, text, texts]) * len(distinct) + at, return_inverse=True, return_counts=True)
    own, before = repeats[place], n + np.arange(n) - 1
    before[begins] = 2 * n + texts
    means = []
    for count, total, part in zip(counts, sums, (wanted, np.ones_like(wanted))):
        others = count[at] - own * np.concatenate([part[text], part[text], part])
        alone = (others[n : 2 * n] + 1) / ((total - lengths * part)[text] + size)
        after = others[:n] / np.maximum(others[before], 1)
        means.append(np.add.reduceat(-np.log(PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * alone), begins) / lengths if n else np.zeros(0))
    return means


def domain_scores(docs: DataFrame, targets: DataFrame, key: str = "doc_id", text: str = "text", batch_words: int = BATCH_WORDS) -> DataFrame:
    """``(key, n_words, target_loss, corpus_loss, score)`` for every row of ``docs``.

    ``targets`` holds the ``key`` of each document of the target domain. Losses
    are means per word; a null or blank text has 0 words and null losses.
    """
    texts = docs.select(F.col(key).cast("string").alias("doc_id"), text_or_empty(text).alias("text"))

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, rows, found, size = WordKeys(), [], [], 0
        for part in parts:
            for doc, body in zip(part["doc_id"], part["text"]):
                words = body.lower().split()
                rows.append(doc)
                found.append(np.fromiter(map(keys.__getitem__, words), np.uint64, len(words)))
                size += max(len(words), 1)
                if size >= batch_words:
                    yield _packed(rows, found)
                    rows, found, size = [], [], 0
        if rows:
            yield _packed(rows, found)

    packed = texts.mapInPandas(pack, "ids array<string>, lengths array<bigint>, words binary, text binary")
    batches = staged(packed.withColumn("batch", F.expr("uuid()")), "word-batches")
    chosen = staged(targets.select(F.col(key).cast("string").alias("id")).distinct(), "targets")
    members = batches.select("batch", F.posexplode(F.arrays_zip(F.col("ids").alias("id"), F.col("lengths").alias("n"))).alias("at", "doc"))
    members = members.select("batch", "at", "doc.id", "doc.n").join(chosen, "id")
    marks = staged(members.groupBy("batch").agg(F.collect_list("at").alias("places"), F.sum("n").alias("target")), "target-documents")
    total = batches.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)))
    sums = [int(df.first()[0] or 0) for df in (marks.agg(F.sum("target")), total)]
    batches = batches.join(marks.select("batch", "places"), "batch", "left")
    bits = max(RANGES, sums[1] // RANGE_WORDS).bit_length() - 1

    def ask(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        for part in parts:
            for batch, *row in part.itertuples(index=False):
                lengths, wanted, keys = _unpacked(*row)
                inside = np.repeat(wanted, lengths) > 0
                distinct, total = np.unique(keys, return_counts=True)
                chosen, n = np.unique(keys[np.concatenate([inside, inside, wanted[lengths > 0] > 0])], return_counts=True)
                target = np.zeros_like(total)
                target[np.searchsorted(distinct, chosen)] = n
                cuts = [0, *np.searchsorted(distinct, edges).tolist(), len(distinct)]
                rows = [
                    (batch, i, _planes(np.diff(distinct[a:b], prepend=START)), _planes(target[a:b]), _planes(total[a:b]))
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b
                ]
                yield pd.DataFrame(rows, columns=["batch", "range", "keys", "target", "total"])

    def answer(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream = (row for part in parts for row in part.itertuples(index=False, name=None))
        for number, rows in groupby(stream, key=itemgetter(1)):
            names, _, keys, *counts = zip(*rows)
            keys = [_numbers(k, np.uint64).cumsum(dtype=np.uint64) for k in keys]
            distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
            ends = np.cumsum([len(k) for k in keys])[:-1]
            out = {"batch": names, "range": number, "words": [int((distinct & np.uint64(1) == 0).sum())] + [0] * (len(names) - 1)}
            for column, parts_of in zip(("target", "total"), counts):
                summed = np.bincount(at, np.concatenate([_numbers(c, np.int64) for c in parts_of])).astype(np.int64)
                out[column] = [_planes(c) for c in np.split(summed[at], ends)]
            yield pd.DataFrame(out)

    asked = batches.select("batch", "lengths", "places", "words", "text").mapInPandas(ask, "batch string, range int, keys binary, target binary, total binary")
    asked = asked.repartition("range").sortWithinPartitions("range")
    answers = staged(asked.mapInPandas(answer, "batch string, range int, words bigint, target binary, total binary"), "word-counts")
    # The start counts as a word here and stands for those never seen.
    size = int(answers.agg(F.sum("words")).first()[0] or 0)

    def score(batch: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        row, counts = batch.iloc[0], counts.sort_values("range")
        lengths, wanted, keys = _unpacked(row["lengths"], row["places"], row["words"], row["text"])
        out = pd.DataFrame({"doc_id": row["ids"], "n_words": lengths, "target_loss": np.nan, "corpus_loss": np.nan})
        if len(keys):
            both = [np.concatenate([_numbers(c, np.int64) for c in counts[column]]) for column in ("target", "total")]
            out.loc[lengths > 0, ["target_loss", "corpus_loss"]] = np.transpose(_losses(lengths, wanted, keys, both, sums, size))
        return out

    asking = batches.select("batch", "ids", "lengths", "places", "words", "text").groupBy("batch")
    scored = asking.cogroup(answers.select("batch", "range", "target", "total").groupBy("batch"))
    scored = scored.applyInPandas(score, "doc_id string, n_words bigint, target_loss double, corpus_loss double")
    id_type = docs.schema[key].dataType
    return scored.select(
        F.col("doc_id").cast(id_type).alias(key), "n_words", "target_loss", "corpus_loss", (F.col("target_loss") - F.col("corpus_loss")).alias("score")
    )


def good_text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's closeness to the documents labelled as good and not toxic."""
    good = read(spark, root, "labels").where("quality = 1 and toxic = 0")
    return domain_scores(read(spark, root, "documents"), good)
