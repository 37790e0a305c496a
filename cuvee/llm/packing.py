"""Pack documents into as few fixed-length sequences as possible with a grouping genetic algorithm.

Documents become pieces of at most one sequence. Pieces are dealt into shards
of bounded size, and several islands evolve packings of each shard: a child
takes whole well-filled sequences from one parent, keeps those of the other
parent that share no piece with them, and best-fits the pieces displaced.
Between epochs every island passes its best packing to the next. What the
shards leave in poorly filled sequences is pooled and packed once more.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.tables import read, text_or_empty
from cuvee.llm.word_ids import WordIds
from cuvee.session import staged

CAPACITY = 4096
END_OF_DOCUMENT = 1

SHARD_PIECES = 8192
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 4
POPULATION = 4
# Sequences filled less than this are packed again with those of other shards.
WELL_FILLED = 0.995

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(df: DataFrame, words: WordIds, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's token ids and end mark, cut at ``capacity``.

    A null text counts as empty, so its document is the end mark alone.
    """
    shared = df.sparkSession.sparkContext.broadcast(words)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = shared.value.encode, END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, body in zip(batch["doc_id"], batch["text"]):
                ids = encode(body) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return df.select(F.col(key).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text")).mapInPandas(cut, PIECES)


def _best_fit(order: np.ndarray, lengths: list[int], bins: np.ndarray, rooms: list[int], capacity: int) -> None:
    """Put each item of ``order`` into the fullest bin that still takes it, or into a new one.

    ``rooms`` holds free space and bin number of every open bin as one sortable integer.
    """
    fresh = int(bins.max(initial=-1)) + 1
    for item in order.tolist():
        need = lengths[item]
        at = bisect_left(rooms, need << 32)
        if at == len(rooms):
            free, target, fresh = capacity, fresh, fresh + 1
        else:
            room = rooms.pop(at)
            free, target = room >> 32, room & 0xFFFFFFFF
        bins[item] = target
        if free > need:
            insort(rooms, (free - need) << 32 | target)


def _in_turn(order: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Fill one bin after the other in the given order; a bin is left when the next item doesn't fit."""
    bins, ends = np.empty(len(order), dtype=np.int64), np.cumsum(lengths[order])
    start = number = 0
    while start < len(order):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + capacity, "right"))
        bins[order[start:stop]] = number
        start, number = stop, number + 1
    return bins


def _rooms(bins: np.ndarray, lengths: np.ndarray, capacity: int) -> list[int]:
    placed = bins >= 0
    fill = np.bincount(bins[placed], weights=lengths[placed]).astype(np.int64)
    open_bins = np.flatnonzero((fill > 0) & (fill < capacity))
    return sorted(((capacity - fill[open_bins]) << 32 | open_bins).tolist())


def _fitness(bins: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, unevenly filled ones, whose gaps are easier to use."""
    fill = np.bincount(bins, weights=lengths)
    fill = fill[fill > 0]
    return -len(fill), float(np.square(fill / capacity).mean())


def _child(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    fill = np.bincount(a, weights=lengths)
    chosen = (fill >= np.median(fill[fill > 0])) & (rng.random(len(fill)) < 0.5)
    given = chosen[a]
    touched = np.zeros(b.max() + 1, dtype=bool)
    touched[b[given]] = True
    child = np.where(touched[b], -1, b)
    child[given] = a[given] + len(touched)
    _, packed = np.unique(child, return_inverse=True)
    child = packed - int((child == -1).any())
    # Items are in descending order of length, so the displaced ones are too.
    _best_fit(np.flatnonzero(child < 0), lengths.tolist(), child, _rooms(child, lengths, capacity), capacity)
    return child


def _evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, seed: int) -> list[np.ndarray]:
    rng, score = np.random.default_rng(seed), lambda s: _fitness(s, lengths, capacity)
    # Plain packings in random order; all that is better about later ones comes from crossover.
    population = population + [_in_turn(rng.permutation(len(lengths)), lengths, capacity) for _ in range(POPULATION - len(population))]
    least = -(-int(lengths.sum()) // capacity)
    for _ in range(GENERATIONS):
        population = sorted(population, key=score, reverse=True)[:POPULATION]
        if -score(population[0])[0] <= least:
            break
        pairs = [rng.permutation(len(population))[:2] for _ in range(POPULATION)]
        population += [_child(population[i], population[j], lengths, capacity, rng) for i, j in pairs]
    return sorted(population, key=score, reverse=True)[:POPULATION]


def _in_order(items: pd.DataFrame) -> pd.DataFrame:
    return items.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)


def _pack_shards(pieces: DataFrame, shard_pieces: int, capacity: int) -> DataFrame:
    """``pieces`` with their ``shard``, ``bin``, ``offset`` and the ``fill`` of their bin."""
    shards = max(1, -(-pieces.count() // shard_pieces))
    items = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)).cast("int"))
    packings = "shard int, island int, place int, bins_used bigint, evenness double, bins array<int>"
    evolved = pieces.sparkSession.createDataFrame([], packings)

    def epoch(key: tuple, items: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        lengths = _in_order(items)["length"].to_numpy()
        if not len(lengths):
            return pd.DataFrame(columns=["shard", "island", "place", "bins_used", "evenness", "bins"])
        start = [np.asarray(b, dtype=np.int64) for b in old.sort_values(["place", "bins_used"])["bins"]]
        best = _evolve(lengths, start, capacity, seed=len(start) * 1000 + int(key[0]) * ISLANDS + int(key[1]))
        rows = [(*key, i, -(f := _fitness(b, lengths, capacity))[0], f[1], b.astype(np.int32)) for i, b in enumerate(best)]
        return pd.DataFrame(rows, columns=["shard", "island", "place", "bins_used", "evenness", "bins"])

    copies = items.select("*", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    for _ in range(EPOCHS):
        visitors = evolved.where("place = 0").withColumn("island", ((F.col("island") + 1) % ISLANDS).cast("int"))
        old = evolved.unionByName(visitors)
        evolved = copies.groupBy("shard", "island").cogroup(old.groupBy("shard", "island")).applyInPandas(epoch, packings)
        evolved = staged(evolved, "packings")
    best = evolved.groupBy("shard").agg(
        F.max_by("bins", F.struct(-F.col("bins_used"), "evenness", -F.col("island"), -F.col("place"))).alias("bins")
    )

    def place(key: tuple, items: pd.DataFrame, best: pd.DataFrame) -> pd.DataFrame:
        items = _in_order(items).assign(bin=np.asarray(best["bins"].iloc[0], dtype=np.int64))
        same = items.groupby("bin")["length"]
        return items.assign(offset=same.cumsum() - items["length"], fill=same.transform("sum"))

    columns = PIECES + ", shard int, bin bigint, offset bigint, fill bigint"
    return items.groupBy("shard").cogroup(best.groupBy("shard")).applyInPandas(place, columns)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and an ``offset`` in it; no sequence holds more than ``capacity`` tokens."""
    first = staged(_pack_shards(staged(pieces, "pieces"), shard_pieces, capacity), "packed")
    good = F.col("fill") >= WELL_FILLED * capacity
    second = _pack_shards(first.where(~good).select(*pieces.columns), shard_pieces, capacity)
    number = lambda level: ((F.col("shard").cast("bigint") * 2 + level) * 2**24 + F.col("bin")).alias("sequence_id")
    result = lambda df, level: df.select(*pieces.columns, number(level), "offset")
    return result(first.where(good), 0).unionByName(result(second, 1))


def pack_documents(df: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize ``df`` with the word vocabulary in the folder ``tokenizers`` and pack all of it."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        words = WordIds(f.read())
    return pack_pieces(token_pieces(df, words))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return pack_documents(read(spark, root, "documents"))
