"""Snapshot versions, publish markers and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cuvee.plans import commands
from cuvee.session import run_dir, shared_dir
from cuvee.sources import jdbc
from cuvee.sources import snapshots as snap
from cuvee.sources.catalog import WINE_SCHEMA, KeyCheckError


def test_newest_published_version_is_current(spark):
    root = tempfile.mkdtemp(prefix="cuvee-snap-")
    first, _ = snap.write_and_publish(spark.range(3), root)
    second, observed = snap.write_and_publish(spark.range(5), root, metrics={"rows": F.count(F.lit(1))})
    assert observed == {"rows": 5}
    assert snap.current_version(spark, root) == second != first
    assert snap.read_published(spark, root).count() == 5


def test_unpublished_versions_are_invisible(spark):
    root = tempfile.mkdtemp(prefix="cuvee-snap-")
    path, _ = snap.write_snapshot(spark.range(4), root)
    assert snap.current_version(spark, root) is None
    with pytest.raises(FileNotFoundError):
        snap.read_published(spark, root)
    snap.publish(spark, root, path)
    assert snap.current_version(spark, root) == path


def test_failed_check_removes_its_own_version_and_publishes_nothing(spark):
    root = tempfile.mkdtemp(prefix="cuvee-snap-")

    def reject(values):
        raise ValueError(f"rejected {values}")

    with pytest.raises(ValueError):
        snap.write_and_publish(spark.range(2), root, metrics={"rows": F.count(F.lit(1))}, check=reject)
    assert snap.current_version(spark, root) is None
    assert [d for d in os.listdir(root) if d.startswith("v")] == []


def test_publish_refuses_an_incomplete_folder(spark):
    root = tempfile.mkdtemp(prefix="cuvee-snap-")
    os.makedirs(f"{root}/v-incomplete")
    with pytest.raises(snap.PublishError):
        snap.publish(spark, root, f"{root}/v-incomplete")


def test_landed_copy_is_checked_before_it_is_published(spark, monkeypatch):
    # Made-up rows stand in for the database read.
    root = tempfile.mkdtemp(prefix="cuvee-land-")
    row = [None] * (len(WINE_SCHEMA) - 1)
    for ids, published in (([1, 2, 2], False), ([1, None], False), ([1, 2], True)):
        monkeypatch.setattr(jdbc, "read_ranges", lambda *a: spark.createDataFrame([(i, *row) for i in ids], WINE_SCHEMA))
        if published:
            assert jdbc.land_snapshot(spark, "url", "wine", [], root) == snap.current_version(spark, root)
            assert snap.read_published(spark, root).count() == len(ids)
        else:
            with pytest.raises(KeyCheckError):
                jdbc.land_snapshot(spark, "url", "wine", [], root)
            assert snap.current_version(spark, root) is None


def test_label_fill_refuses_repeated_ids(spark):
    root = tempfile.mkdtemp(prefix="cuvee-ids-")
    row = [None] * (len(WINE_SCHEMA) - 1)
    spark.createDataFrame([(1, *row), (1, *row)], WINE_SCHEMA).write.parquet(f"{root}/wine.parquet")
    with pytest.raises(KeyCheckError):
        commands.fill_labels(spark, root)


def test_scratch_folders_live_under_the_checkpoint_setting(spark):
    base = shared_dir(spark)
    assert base == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(f"{base}/cuvee/job-")


def test_snapshot_files_are_sorted_by_id(spark):
    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="cuvee-snap-")
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("id")).repartition(3)
    path, _ = snap.write_and_publish(df, root)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert files
    for f in files:
        ids = pq.read_table(os.path.join(path, f)).column("id").to_pylist()
        assert ids == sorted(ids)
