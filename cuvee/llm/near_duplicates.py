"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Texts with equal shingle sets form one class of copies; the rest works on
   one text of each class.
2. MinHash signatures are cut into bands. The number of bands and of rows in a
   band is the cheapest that finds a pair at the threshold with the wanted
   recall. Texts that share a band hash, directly or through others, form a
   family; only ids and hashes are moved for this.
3. The full shingle sets of each family meet in one cell, or, if the family is
   large, in one cell for each pair of its blocks. A cell computes all exact
   similarities as one matrix product and returns a row or two per text: how
   many texts it is linked to, and which group it belongs to. Pairs of texts
   are never written as rows, however many near copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.tables import free_name, read, text_or_empty
from cuvee.operators.clusters import components
from cuvee.session import staged

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 160
# Texts of a large family that one side of a cell holds.
BLOCK = 1024
# Columns of the membership matrix that are held at a time.
COLUMNS = 8192
# Bits for each id in the bitmap that tells which texts a join may need, bits in one row of it, and rows at most (128 MB).
BITS = 32
MAP_BITS = 8 * 4096
MAX_MAPS = 32768

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def band_plan(threshold: float = THRESHOLD, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the most selective bands that still find pairs at ``threshold`` with ``recall``."""
    for rows in range(max_hashes, 0, -1):
        hit = threshold**rows
        bands = 1 if hit >= recall else int(np.ceil(np.log(1 - recall) / np.log1p(-hit)))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("no number of bands reaches this recall with so few hashes")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Hashes the runs of ``words`` words of a text, all at once.

    Words end at ASCII white space. A text of fewer words is one shingle.
    """

    def __init__(self, words: int = WORDS) -> None:
        self.words = words
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            steps = np.full((2, 2 * size), [[_BASE], [_INVERSE]], np.uint64)
            steps[:, 0] = 1
            self.powers, self.inverses = steps.cumprod(axis=1, dtype=np.uint64)

    def __call__(self, text: str) -> np.ndarray:
        """The sorted distinct shingle hashes of ``text``; empty for a blank text."""
        data = np.frombuffer(text.encode(), np.uint8)
        inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if not len(edges):
            return np.zeros(0, np.uint64)
        self._grow(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), ((data + np.uint64(1)) * self.powers[: len(data)]).cumsum(dtype=np.uint64)])
        starts, ends = edges[::2], edges[1::2]
        word = _mix((sums[ends] - sums[starts]) * self.inverses[starts])
        n = max(1, len(word) - self.words + 1)
        run = np.zeros(n, np.uint64)
        for k in range(min(self.words, len(word))):
            run = run * np.uint64(_BASE) + word[k : k + n]
        return np.unique(_mix(run))


def signatures(df: DataFrame, bands: int, rows: int, key: str, text: str) -> DataFrame:
    """``(doc_id, same, size, bands)``: the hash of the shingle set, its size and its band hashes; no row for a blank text."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, rng = Shingler(), np.random.default_rng(0)
        factors = rng.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        offsets = rng.integers(0, 1 << 63, bands * rows, dtype=np.uint64)
        weights = _mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            out = []
            for doc, body in zip(batch["doc_id"], batch["text"]):
                found = shingles(body)
                if not len(found):
                    continue
                low = np.full(bands * rows, np.iinfo(np.uint64).max)
                for at in range(0, len(found), 1024):
                    part = found[at : at + 1024]
                    np.minimum(low, (factors[:, None] * part + offsets[:, None]).min(axis=1), out=low)
                hashes = _mix((_mix(low).reshape(bands, rows) * weights).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                same = f"{found.sum(dtype=np.uint64):016x}{np.bitwise_xor.reduce(_mix(found + np.uint64(1))):016x}"
                out.append((doc, same, len(found), hashes.view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "same", "size", "bands"])

    rows_in = df.select(F.col(key).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text")).where("doc_id is not null")
    return rows_in.mapInPandas(sign, "doc_id bigint, same string, size int, bands array<bigint>")


def _links(sets: list[np.ndarray], upper: np.ndarray | None, threshold: float) -> np.ndarray:
    """Which of the sets are similar enough, as a square boolean matrix.

    ``upper`` marks the sets of a second block; then only pairs across the two blocks count.
    """
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    rows, columns = rows[shared[columns]], (np.cumsum(shared) - 1)[columns][shared[columns]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        lo, hi = np.searchsorted(columns, [first, first + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, columns[hi - 1] - first + 1)), np.float32)
        part[rows[lo:hi], columns[lo:hi] - first] = 1
        common += part @ part.T
    linked = common >= threshold * (sizes[:, None] + sizes - common.astype(np.float64)) - 1e-9
    np.fill_diagonal(linked, False)
    if upper is not None:
        linked &= upper[:, None] != upper
    return linked


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that it is connected to."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label, len(label)).min(axis=1)
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _cells(families: DataFrame, threshold: float) -> DataFrame:
    """``(rep, cell, upper)``: which cells each text's shingle set is sent to.

    A family of up to ``BLOCK`` texts is one cell. A larger one is cut by set
    size and then by hash; two blocks share a cell if their sizes can be
    similar, which holds only within a factor of 1 / ``threshold``.
    """
    # A little wider than that factor, so that rounding can't put a level between two such sizes.
    width = max(-float(np.log(threshold)), 0.01) + 1e-9
    sizes = staged(families.groupBy("component").agg(F.count(F.lit(1)).alias("texts")), "family-sizes")
    placed = families.join(sizes, "component")
    level = F.when(F.col("texts") <= BLOCK, 0).otherwise(F.floor(F.log("size") / width))
    placed = placed.withColumn("level", level.cast("int"))
    parts = staged(placed.groupBy("component", "level").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")), "levels")
    placed = placed.join(parts, ["component", "level"]).withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"))
    blocks = parts.select("component", "level", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    a, b = blocks.alias("a"), blocks.alias("b")
    near = (F.col("a.component") == F.col("b.component")) & F.col("b.level").between(F.col("a.level"), F.col("a.level") + 1)
    pairs = a.join(b, near).where("b.level > a.level or b.part >= a.part")
    cell = F.struct("a.component", F.col("a.level").alias("la"), F.col("a.part").alias("pa"), F.col("b.level").alias("lb"), F.col("b.part").alias("pb"))
    mixed = (F.col("a.level") != F.col("b.level")) | (F.col("a.part") != F.col("b.part"))
    sides = F.when(mixed, F.array(F.struct(F.col("a.level").alias("level"), F.col("a.part").alias("part"), F.lit(0).alias("upper")),
                                  F.struct(F.col("b.level").alias("level"), F.col("b.part").alias("part"), F.lit(1).alias("upper"))))
    sides = F.coalesce(sides, F.array(F.struct(F.col("a.level").alias("level"), F.col("a.part").alias("part"), F.lit(-1).alias("upper"))))
    targets = staged(pairs.select(F.col("a.component").alias("component"), F.xxhash64(cell).alias("cell"), F.inline(sides)), "cells")
    return placed.join(targets, ["component", "level", "part"]).select("rep", "cell", "upper")


def _marked(df: DataFrame, key: str, ids: DataFrame, mark: str) -> DataFrame:
    """``df`` with ``mark``: false for rows whose key is surely not in the first column of ``ids``.

    Each id sets one bit of a bitmap at a place given by its hash. The bitmap has
    ``BITS`` bits an id and is broadcast, so that a join with few of the rows needs
    to shuffle only those and a few others, not every text.
    """
    maps = min(MAX_MAPS, max(1, -(-ids.count() * BITS // MAP_BITS)))
    number, place = free_name(df, "map_number"), f"pmod(xxhash64(cast(`{{}}` as bigint)), {maps * MAP_BITS}L)"
    at = F.expr(place.format(ids.columns[0]))
    bits = ids.select(F.floor(at / MAP_BITS).alias(number), (at % MAP_BITS).alias("bit"))
    bits = bits.groupBy(number).agg(F.bitmap_construct_agg("bit").alias(mark))
    at = F.expr(place.format(key))
    joined = df.withColumn(number, F.floor(at / MAP_BITS)).join(F.broadcast(bits), number, "left")
    byte = F.conv(F.hex(F.substring(mark, (at % MAP_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return joined.withColumn(mark, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop(number)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, class_id, links, copies)`` for every row of ``df``.

    ``class_id`` is the smallest id of the documents connected by links or
    equal shingle sets; ``links`` counts the other shingle sets that are similar
    to the row's own, and ``copies`` the rows that share it. A null or blank
    text is a class of its own, and so is a null id. Repeated ids are joined by
    each of their texts.
    """
    bands, rows = band_plan(threshold)
    signed = staged(signatures(df, bands, rows, key, text), "signatures")
    texts = staged(
        signed.groupBy("same").agg(
            F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.min("size").alias("size"), F.min("bands").alias("bands")
        ),
        "texts",
    )
    keys = texts.select("rep", F.explode("bands").alias("band"))
    families = staged(components(keys, "rep", "band").join(texts.select("rep", "size"), "rep"), "families")
    cells = staged(_cells(families, threshold), "placed")

    def shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler()
        for batch in batches:
            yield pd.DataFrame({"rep": batch["rep"], "cell": batch["cell"], "upper": batch["upper"], "set": [shingles(t).tobytes() for t in batch["text"]]})

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream = (row for b in batches for row in zip(b["cell"], b["upper"], b["rep"], b["set"]))
        for _, members in groupby(stream, key=itemgetter(0)):
            _, upper, reps, sets = zip(*members)
            reps = np.array(reps)
            linked = _links([np.frombuffer(s, np.uint64) for s in sets], np.array(upper) if max(upper) >= 0 else None, threshold)
            if linked.any():
                yield pd.DataFrame({"rep": reps, "links": linked.sum(axis=1), "root": reps[_groups(linked)]})

    # The texts of families are found by a sort-merge join at every size, so that small runs show what large ones cost.
    wanted = cells.groupBy("rep").agg(F.collect_list(F.struct("cell", "upper")).alias("cells"))
    bodies = df.select(F.col(key).cast("bigint").alias("rep"), text_or_empty(text).alias("text"))
    bodies = _marked(bodies, "rep", families.select("rep"), "wanted").where("wanted").drop("wanted").join(wanted.hint("merge"), "rep")
    sets = bodies.select("rep", "text", F.inline("cells")).mapInPandas(shingle_sets, "rep bigint, cell bigint, upper int, set binary")
    sets = sets.repartition("cell").sortWithinPartitions("cell", "rep")
    found = staged(sets.mapInPandas(verify, "rep bigint, links bigint, root bigint").where("links > 0"), "verified")
    joined = components(found.select("rep", F.col("root").alias("key")), "rep", "key")
    classes = texts.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left").join(joined, "rep", "left")
    classes = staged(classes.select("same", "links", "copies", F.coalesce("component", "rep").alias("class_id")), "classes")
    members = signed.select("doc_id", "same").join(classes, "same").select("doc_id", "class_id", "links", "copies")
    ids = df.select(F.col(key).cast("bigint").alias("doc_id"), F.trim(F.translate(text_or_empty(text), "\t\n\x0b\x0c\r", "     ")).alias("text"))
    alone = ids.where("doc_id is null or text = ''").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).alias("links"), F.lit(1).alias("copies"))
    return members.unionByName(alone).select("doc_id", "class_id", F.coalesce("links", F.lit(0)).alias("links"), "copies")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest id.

    Blank texts and rows without an id are kept. Of rows that repeat an id, the
    last in text order stays.
    """
    classes = near_duplicates(docs, key, text, threshold).select("doc_id", "class_id")
    ids = staged(classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count(F.lit(1)).alias("rows")), "class-ids")
    known = free_name(docs, "known_id")
    others = ids.where("class_id < doc_id").select(F.col("doc_id").alias(known))
    mark = free_name(docs, "maybe_dropped")
    marked = _marked(docs, key, others, mark)
    kept = marked.where(F.col(mark)).join(others, F.col(key) == F.col(known), "left_anti").unionByName(marked.where(~F.col(mark))).drop(mark)
    repeated = ids.where("doc_id is not null and rows > 1 and class_id = doc_id").select(F.col("doc_id").alias(known))
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, F.col(key) == F.col(known), "left_anti")
    every = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    one = kept.join(repeated, F.col(key) == F.col(known), "left_semi").groupBy(key).agg(F.max_by(every, F.col(text)).alias(known))
    return single.unionByName(one.select(f"{known}.*"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read(spark, root, "documents"))
