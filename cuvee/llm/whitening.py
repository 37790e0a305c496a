"""Whiten embeddings with components taken from an exact characteristic polynomial.

Components are rounded to integers, so that sums over any number of rows are
exact and don't depend on how the rows are spread. The scatter matrix is then an
integer matrix, and so is its characteristic polynomial: it is computed modulo
many primes, one small task each, and put together by the Chinese remainder
theorem. All of its roots are real, so the number of roots above any value is
known exactly from signs, which isolates each of them to any precision, also
repeated ones. A few steps of inverse iteration near a root give its component.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.tables import read

SCALE = 1024
COMPONENTS = 8
# Leading bits of each root, and decimal digits of the work on components.
ROOT_BITS = 120
DIGITS = 70
# Sums of products of larger integers would not be exact in double precision.
_EXACT = 2.0**53
_LARGEST = 2.0**40
_BLOCK = 4096

_SUMS = "i int, j int, total decimal(38,0)"


# ---- exact sums over the rows


def _usable(vector: str) -> F.Column:
    """True for vectors without null, non-finite or huge entries."""
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) >= _LARGEST / SCALE))


def _integers(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """``floor(SCALE * x)`` of every entry; short vectors are continued with zeros."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(flat.offsets.to_numpy())
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return out


def _product(x: np.ndarray) -> np.ndarray:
    """``x.T @ x``, exact: in double precision where that can hold all sums, else with whole numbers of any size."""
    if np.abs(x).max(initial=0) ** 2 * len(x) < _EXACT:
        return (x.T @ x).astype(np.int64).astype(object)
    y = x.astype(np.int64).astype(object)
    return y.T.dot(y)


def scatter(vectors: DataFrame, vector: str) -> tuple[int, list[int], list[list[int]]]:
    """``n``, the sums S of all rows x, and the matrix ``n * sum(x x') - S S'``, which is n² times the covariance."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                rows = _integers(batch.column(0).slice(at, _BLOCK))
                # A leading one in each row also adds up the rows and their entries.
                part = _product(np.hstack([np.ones((len(rows), 1)), rows]))
                if len(part) > len(total):
                    part, total = total, part
                total[: len(part), : len(part)] += part
        i, j = np.triu_indices(len(total))
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(decimal.Decimal, total[i, j]), pa.decimal128(38, 0))], ["i", "j", "total"])

    sums = vectors.select(vector).mapInArrow(add, _SUMS).groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total"))
    found = {(r["i"], r["j"]): int(r["total"]) for r in sums.collect()}
    n, size = found.get((0, 0), 0), max((j for _, j in found), default=0)
    s = [found[0, j] for j in range(1, size + 1)]
    return n, s, [[n * found[min(i, j) + 1, max(i, j) + 1] - s[i] * s[j] for j in range(size)] for i in range(size)]


# ---- characteristic polynomial


def primes(count: int, below: int = 2**31) -> list[int]:
    """The largest ``count`` primes below a limit of at most 2**31."""
    found, n = [], below - 1 - below % 2
    while len(found) < count:
        odd = (n - 1) & -(n - 1)
        powers = ((pow(a, (n - 1) // odd, n), odd) for a in (2, 3, 5, 7))
        if all(x == 1 or any(pow(x, 1 << k, n) == n - 1 for k in range(odd.bit_length() - 1)) for x, odd in powers):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime, constant term first.

    The matrix is made upper Hessenberg by exchanges and eliminations that keep
    the polynomial, which then follows from its leading blocks.
    """
    h, size = matrix % p, len(matrix)
    for k in range(size - 2):
        rows = np.flatnonzero(h[k + 1 :, k])
        if not len(rows):
            continue
        pivot, at = k + 1, k + 1 + rows[0]
        h[[pivot, at]] = h[[at, pivot]]
        h[:, [pivot, at]] = h[:, [at, pivot]]
        factors = h[k + 2 :, k] * pow(int(h[pivot, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[pivot] % p) % p
        h[:, pivot] = (h[:, pivot] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - h[k, k] * blocks[k] % p) % p
        chain = 1
        for i in range(k - 1, -1, -1):
            chain = chain * int(h[i + 1, i]) % p
            if not chain:
                break
            blocks[k + 1] = (blocks[k + 1] - chain * int(h[i, k]) % p * blocks[i] % p) % p
    return blocks[size]


def characteristic_polynomial(spark: SparkSession, matrix: Sequence[Sequence[int]]) -> list[int]:
    """Whole coefficients, highest first, of a symmetric integer matrix without negative eigenvalues.

    The primes are dealt to tasks; each returns one remainder per coefficient.
    """
    size = len(matrix)
    # No coefficient exceeds this power, by the means of the eigenvalues.
    bits = size * log2(2 + sum(matrix[i][i] for i in range(size)) // size) + 2
    chosen = primes(int(bits / 30.9) + 2)

    def reduce_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = np.array(matrix, object)
        for batch in batches:
            rest = [polynomial_modulo((whole % p).astype(np.int64), p) for p in map(int, batch["p"])]
            yield pd.DataFrame({"p": batch["p"], "rest": rest})

    tasks = min(len(chosen), 2 * spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame([(p,) for p in chosen], "p bigint").repartition(tasks)
    total, product = [0] * (size + 1), 1
    for p in chosen:
        product *= p
    for row in dealt.mapInPandas(reduce_all, "p bigint, rest array<bigint>").collect():
        others = product // row["p"]
        unit = others * pow(others, -1, row["p"])
        total = [t + unit * r for t, r in zip(total, row["rest"])]
    centred = [(t + product // 2) % product - product // 2 for t in total]
    return centred[::-1]


# ---- roots and components


def roots_above(coefficients: Sequence[int], a: int) -> int:
    """How many roots exceed ``a`` > 0, for a polynomial with only real roots.

    Moving the origin to ``a`` leaves exactly one change of sign per root above it.
    """
    powers = accumulate([a] * (len(coefficients) - 1), lambda x, y: x * y, initial=1)
    row = [c * x for c, x in zip(coefficients, reversed(list(powers)))]
    signs = []
    while row:
        row = list(accumulate(row))
        if last := row.pop():
            signs.append(last > 0)
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: Sequence[int], count: int, bits: int = ROOT_BITS) -> list[decimal.Decimal]:
    """The ``count`` largest roots, repeated ones as often as they occur; only those above 0.

    An interval is halved by counting the roots above its middle until it holds
    a single one; from then on the sign of the polynomial is enough.
    """
    top = max(-coefficients[1], 1).bit_length()
    shift = max(bits - top, 0)
    scaled = [c << (shift * k) for k, c in enumerate(coefficients)]
    found = []
    for k in range(1, count + 1):
        low, high = 0, 1 << (top + shift)
        above_low, above_high = roots_above(scaled, 1), 0
        if above_low < k:
            break
        while high - low > 1:
            middle = (low + high) // 2
            if above_low == k and above_high == k - 1:
                value = reduce(lambda total, c: total * middle + c, scaled)
                above = k if value and (value < 0) == (k % 2 == 1) else k - 1
            else:
                above = roots_above(scaled, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(decimal.Decimal(2 * low + 1) / (2 << shift))
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with exchanges; a vanished pivot counts as tiny, which the null space then dominates."""
    a = np.hstack([matrix, right[:, None]])
    size, tiny = len(matrix), decimal.Decimal(10) ** -DIGITS * max(abs(matrix).max(), 1)
    for k in range(size):
        at = k + int(np.argmax(abs(a[k:, k])))
        a[[k, at]] = a[[at, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1 :, k:] -= (a[k + 1 :, k] / a[k, k])[:, None] * a[k, k:]
    x = a[:, -1].copy()
    for k in range(size - 1, -1, -1):
        x[k] = (x[k] - a[k, k + 1 : -1].dot(x[k + 1 :])) / a[k, k]
    return x


def components(matrix: Sequence[Sequence[int]], roots: Sequence[decimal.Decimal]) -> np.ndarray:
    """Unit eigenvectors, one column per root; those of repeated roots are at right angles too."""
    found: list[np.ndarray] = []
    with decimal.localcontext(prec=DIGITS):
        whole = np.array([[decimal.Decimal(x) for x in row] for row in matrix], object)
        start = np.random.default_rng(0)
        for root in roots:
            near = whole.copy()
            near[np.diag_indices(len(near))] -= root
            x = np.array([decimal.Decimal(int(v)) for v in start.integers(1, 1000, len(near))], object)
            for _ in range(2):
                x = _solve(near, x)
                for other in found:
                    x = x - other * other.dot(x)
                x = x / x.dot(x).sqrt()
            found.append(x)
    return np.array(found, object).reshape(len(found), len(matrix)).T.astype(np.float64)


# ---- whitening


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)``: up to ``count`` rows per vector.

    ``whitened`` has mean 0 and variance 1 over all rows and no correlation
    between components. ``deviation`` is n² times the squared distance from the
    mean, an exact whole number. ``explained`` is the component's share of the
    variance. ``identity_error`` is how far the whitened covariance, as measured,
    is from the identity.

    Vectors that are null or hold null, non-finite or huge entries (from 2^30)
    take no part, and shorter ones are continued with zeros. Components without
    variance are left out, so an empty table or equal vectors give no rows.
    Repeated rows and null keys are kept.
    """
    spark = vectors.sparkSession
    rows = vectors.where(_usable(vector)).select(F.col(key), F.col(vector).alias("v"))
    key_type = rows.schema[0].dataType.simpleString()
    n, sums, matrix = scatter(rows, "v")
    spread = sum(matrix[i][i] for i in range(len(matrix)))
    roots = largest_roots(characteristic_polynomial(spark, matrix), min(count, len(matrix))) if spread else []
    axes = components(matrix, roots)
    mean = np.array([s / n for s in sums])
    # A root is n² times a variance.
    axes = axes / np.array([float(r.sqrt()) / n for r in roots])
    shared = spark.sparkContext.broadcast((n, sums, mean, axes))

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, mean, axes = shared.value
        total = np.zeros((axes.shape[1] + 1,) * 2)
        for batch in batches:
            w = (_integers(batch.column(0), len(mean)) - mean) @ axes
            w = np.hstack([np.ones((len(w), 1)), w])
            total += w.T @ w
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "total"])

    error = 0.0
    if roots:
        measured = np.zeros((len(roots) + 1,) * 2)
        for i, j, total in rows.select("v").mapInArrow(covariance, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total")).collect():
            measured[i, j] = total / n
        centred = measured[1:, 1:] - np.outer(measured[0, 1:], measured[0, 1:])
        error = float(np.abs(centred - np.eye(len(roots))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, mean, axes = shared.value
        for batch in batches:
            x = _integers(batch.column(1), len(mean))
            far = n * x.astype(np.int64).astype(object) - np.array(sums, object)
            far = pa.array(map(decimal.Decimal, (far * far).sum(axis=1)), pa.decimal128(38, 0))
            w = pa.array(list((x - mean) @ axes), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(0), far, w], ["key", "deviation", "w"])

    shares = F.lit([float(r / spread) for r in roots]).cast("array<double>")
    out = rows.limit(0) if not roots else rows
    out = out.mapInArrow(project, f"key {key_type}, deviation decimal(38,0), w array<double>")
    out = out.select("key", "deviation", F.posexplode("w").alias("k", "whitened"))
    return out.select(
        F.col("key").alias(key), (F.col("k") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading components of all embeddings; a deviation too large for a long is null."""
    return whiten(read(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
