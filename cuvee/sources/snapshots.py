"""Versioned Parquet snapshots that readers see only once complete.

A snapshot root holds one folder per version and a ``_published`` folder of
empty marker files, one per published version. A version is written in full
by a Spark job (which commits its files atomically and leaves ``_SUCCESS``)
and only then gets its marker, so a reader never sees a half-written table,
and a failed job leaves no marker. The source table is never overwritten:
every run writes a new version next to the old ones.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cuvee.sources.ranges import by_ranges

MARKERS = "_published"
# Catalogue tables take about a third less space than with Spark's default.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class PublishError(RuntimeError):
    """A snapshot failed a check after it was written; it was not published."""


def write_snapshot(
    df: DataFrame,
    root: str,
    metrics: dict | None = None,
    check=None,
    drop: tuple[str, ...] = (),
    version: str | None = None,
    sort_by: str | None = "id",
    bounds: Sequence[int] | None = None,
) -> tuple[str, dict]:
    """Write ``df`` as a new, unpublished version below ``root``.

    With ``bounds`` (see :mod:`cuvee.sources.ranges`) each file holds one range
    of ids, so key-range reads open only the files of their range.

    ``metrics`` maps names to aggregate columns observed while writing, at no
    extra pass over the data; ``check(values)`` may raise to stop the
    publication. Returns the version folder and the observed values.
    """
    version = version or new_version()
    path = f"{root.rstrip('/')}/{version}"
    observed: dict = {}
    out = df
    obs = None
    if metrics:
        obs = Observation(f"snapshot_{uuid.uuid4().hex[:8]}")
        out = out.observe(obs, *[c.alias(k) for k, c in metrics.items()])
    if drop:
        out = out.drop(*drop)
    if bounds is not None:
        out = by_ranges(out, bounds)
    if sort_by and sort_by in out.columns:
        # A local sort, no shuffle: row groups get narrow key statistics, so
        # later key-range reads skip most of them.
        out = out.sortWithinPartitions(sort_by)
    out.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    if obs is not None:
        observed = dict(obs.get)
    if check is not None:
        try:
            check(observed)
        except Exception:
            _remove_own(df.sparkSession, path)
            raise
    return path, observed


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a version folder this process wrote in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def publish(spark: SparkSession, root: str, version_path: str) -> str:
    """Mark a fully written version as the current one."""
    version = version_path.rstrip("/").rsplit("/", 1)[-1]
    fs, jpath = _fs(spark, f"{version_path}/_SUCCESS")
    if not fs.exists(jpath):
        raise PublishError(f"{version_path} is not a complete snapshot")
    mfs, marker = _fs(spark, f"{root.rstrip('/')}/{MARKERS}/{version}")
    mfs.create(marker, False).close()
    return version_path


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version folder below ``root``, or None."""
    fs, jpath = _fs(spark, f"{root.rstrip('/')}/{MARKERS}")
    if not fs.exists(jpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(jpath))
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def read_published(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published snapshot below {root}")
    return spark.read.parquet(path)


def write_and_publish(
    df: DataFrame, root: str, metrics: dict | None = None, check=None, drop=(), bounds: Sequence[int] | None = None
) -> tuple[str, dict]:
    """Write a new version, run ``check`` on the observed metrics, then publish it."""
    path, observed = write_snapshot(df, root, metrics=metrics, check=check, drop=drop, bounds=bounds)
    publish(df.sparkSession, root, path)
    return path, observed


def write_table(df: DataFrame, path: str) -> str:
    """Write a side table (quarantine, change log) in one atomic Spark job."""
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return path


def row_count() -> F.Column:
    return F.count(F.lit(1))
