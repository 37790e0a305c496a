"""Exact top-k inner-product search by scattering postings into score arrays.

Vectors are rounded to integers and treated as sparse rows. Candidates are cut
into blocks; each block keeps one posting list per dimension. A query adds its
weight times the postings of each of its dimensions to a dense array with one
score per candidate, so every candidate is scored exactly. The best of each
block are then merged into the best of all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.llm.tables import read

# Rows of a block of candidates and of queries: what one task holds at a time. Each candidate
# is sent once per block of queries, so larger blocks move less.
CANDIDATE_BLOCK = 16384
QUERY_BLOCK = 32768
TOP_K = 20


def integer_vector(vector: str | Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component, computed in double precision; null if any is null or not finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    wide = F.transform(v, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(wide, lambda x: F.floor(x * scale)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows padded with zeros to the longest of them."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _postings(block: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Per dimension, the rows with a weight and their weights; a list most rows are in is kept whole."""
    lists = []
    for weights in np.ascontiguousarray(block.T):
        rows = np.flatnonzero(weights)
        lists.append((slice(None), weights) if 4 * len(rows) > len(weights) else (rows, weights[rows]))
    return lists


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, best first, ties to smaller ids."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    ids = candidates["id"].to_numpy()
    q, c = (_matrix(t["v"].combine_chunks()) if t.num_rows else np.zeros((0, 0), np.int64) for t in (queries, candidates))
    # Narrow sums are faster; they are used where no score can overflow them.
    if float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * max(q.shape[1], 1) < 2**31:
        q, c = q.astype(np.int32), c.astype(np.int32)
    lists, out = _postings(c), ([], [], [])
    for query, row in zip(queries["id"].to_numpy(), q):
        scores = np.zeros(len(ids), dtype=c.dtype)
        for term in np.flatnonzero(row[: len(lists)]):
            rows, weights = lists[term]
            scores[rows] += row[term] * weights
        others = np.flatnonzero(ids != query) if (ids == query).any() else slice(None)
        best = _best(scores[others], ids[others], k)
        out[0].append(np.full(len(best), query))
        out[1].append(ids[others][best])
        out[2].append(scores[others][best].astype(np.int64))
    arrays = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in out]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(x, pa.int64()) for x in arrays))))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = TOP_K,
    key: str = "vec_id",
    vector: str = "embedding",
    candidate_block: int = CANDIDATE_BLOCK,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best rows other than itself.

    Ties go to the smaller id. Rows without an id or with a null or non-finite
    component take no part. Each pair of a query block and a candidate block is
    one task's work, so memory depends on the block sizes alone, and equal
    vectors are spread like all others.
    """
    clean = lambda df: df.select(F.col(key).cast("bigint").alias("id"), integer_vector(vector).alias("v")).where("id is not null and v is not null")
    c, q = clean(vectors), clean(queries)
    n_c, n_q = max(1, -(-c.count() // candidate_block)), max(1, -(-q.count() // query_block))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    copies = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    c = c.select("id", "v", block(n_c).alias("c"), copies(n_q).alias("q"))
    q = q.select("id", "v", block(n_q).alias("q"), copies(n_c).alias("c"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_blocks(left, right, k)

    found = q.groupBy("q", "c").cogroup(c.groupBy("q", "c")).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20, among all vectors."""
    vectors = read(spark, root, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
