"""Resumable fills: commit the change set in key-range batches and record progress.

A long fill is cut into consecutive id ranges. Each batch is one Spark job
that writes its change rows as a folder (committed atomically by the output
committer); only after that commit is a progress marker naming the batch's
last id and folder created. A restart reads the largest recorded id and continues
strictly after it, so no committed batch is lost or written twice, and a batch
interrupted before its marker is simply written again under a new name. Read
the result with :func:`committed_changes`, which leaves out folders without a
marker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import changes as ch
from cuvee.sources import snapshots as snap

MARKER_PREFIX = "last_id="


class ProgressLog:
    """Markers ``<root>/_progress/last_id=<id>@<folder>``, one per committed batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dir = f"{self.root}/_progress"

    def record(self, last_id: int, folder: str = "") -> None:
        fs, path = snap._fs(self.spark, f"{self.dir}/{MARKER_PREFIX}{last_id:020d}@{folder}")
        fs.create(path, True).close()

    def _markers(self) -> list[tuple[int, str]]:
        fs, path = snap._fs(self.spark, self.dir)
        names = [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []
        parts = [n[len(MARKER_PREFIX):].partition("@") for n in names if n.startswith(MARKER_PREFIX)]
        return sorted((int(last), folder) for last, _, folder in parts)

    def last_committed(self) -> int | None:
        return max((last for last, _ in self._markers()), default=None)

    def committed_folders(self) -> list[str]:
        """The change folders whose batches were committed, in order of id."""
        return [f"{self.root}/changes/{folder}" for _, folder in self._markers() if folder]


def batch_bounds(rows: DataFrame, start_id: int | None, batches: int) -> list[int]:
    """Upper id bounds of ``batches`` ranges of about equal size after ``start_id``.

    Uses approximate quantiles of the selected ids (one aggregation); the last
    bound is the largest id, so the ranges cover every selected row.
    """
    sel = ch.key_range(rows, start_id, None)
    probs = [i / batches for i in range(1, batches)]
    got = sel.agg(
        F.percentile_approx("id", probs, 10000).alias("q") if probs else F.lit(None).alias("q"),
        F.max("id").alias("mx"),
    ).first()
    if got["mx"] is None:
        return []
    qs = sorted({int(q) for q in (got["q"] or [])} | {int(got["mx"])})
    return [q for q in qs if start_id is None or q > start_id]


def run_batched(
    spark: SparkSession,
    wine: DataFrame,
    job: Callable[[DataFrame, int | None, int | None], DataFrame],
    out_root: str,
    batches: int = 8,
    start_id: int | None = 0,
) -> list[str]:
    """Run ``job(wine, lo, hi)`` batch by batch after the last committed id.

    Returns the folders written by this run. Each folder holds the change
    rows of ``(lo, hi]``; the marker is recorded once the folder is complete.
    """
    log = ProgressLog(spark, out_root)
    resume_at = log.last_committed()
    lo = start_id if resume_at is None else max(resume_at, start_id if start_id is not None else resume_at)
    written = []
    for hi in batch_bounds(wine, lo, batches):
        folder = f"upto={hi:020d}-{snap.new_version()}"
        path = f"{log.root}/changes/{folder}"
        job(wine, lo, hi).write.mode("errorifexists").parquet(path)
        log.record(hi, folder)
        written.append(path)
        lo = hi
    return written


def read_batches(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def committed_changes(spark: SparkSession, out_root: str, schema) -> DataFrame:
    """All change rows that the runs into ``out_root`` committed, each once."""
    return read_batches(spark, ProgressLog(spark, out_root).committed_folders(), schema)
