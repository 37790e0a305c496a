"""Resumable fills: a run stopped mid-way and restarted loses and repeats nothing."""

from __future__ import annotations

import tempfile

import pytest

from helpers import normalize_rows, sf_dir, spark_rows
from cuvee.plans import labels as lb
from cuvee.plans import resume as rs
from cuvee.plans.commands import LABEL_CHANGE_SCHEMA
from cuvee.sources.catalog import load_wine


class Stop(RuntimeError):
    pass


def test_restart_continues_after_last_committed_batch(spark):
    wine = load_wine(spark, sf_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="cuvee-resume-")
    calls = {"n": 0}

    def stopping_job(df, lo, hi):
        calls["n"] += 1
        if calls["n"] == 3:
            raise Stop("stopped during the third batch")
        return lb.fill_labels(df, lo, hi)

    with pytest.raises(Stop):
        rs.run_batched(spark, wine, stopping_job, out, batches=6)
    log = rs.ProgressLog(spark, out)
    stopped_at = log.last_committed()
    assert stopped_at is not None
    first = rs.read_batches(spark, [f"{out}/changes/{p}" for p in _folders(spark, out)], LABEL_CHANGE_SCHEMA)
    first_rows = spark_rows(first)
    assert all(r[0] <= stopped_at for r in first_rows)

    second_paths = rs.run_batched(spark, wine, lb.fill_labels, out, batches=6)
    second_rows = spark_rows(rs.read_batches(spark, second_paths, LABEL_CHANGE_SCHEMA))
    assert all(r[0] > stopped_at for r in second_rows)
    together = normalize_rows(first_rows + second_rows)
    assert together == spark_rows(lb.fill_labels(wine))
    assert len({r[0] for r in together}) == len(together)


def test_batch_stopped_before_its_marker_is_not_read_twice(spark, monkeypatch):
    wine = load_wine(spark, sf_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="cuvee-resume-")
    record, seen = rs.ProgressLog.record, []

    def stopping_record(self, last_id, folder=""):
        seen.append(last_id)
        if len(seen) == 2:
            raise Stop("stopped after the write, before the marker")
        record(self, last_id, folder)

    monkeypatch.setattr(rs.ProgressLog, "record", stopping_record)
    with pytest.raises(Stop):
        rs.run_batched(spark, wine, lb.fill_labels, out, batches=4)
    rs.run_batched(spark, wine, lb.fill_labels, out, batches=4)
    assert len(_folders(spark, out)) > len(rs.ProgressLog(spark, out).committed_folders())
    assert spark_rows(rs.committed_changes(spark, out, LABEL_CHANGE_SCHEMA)) == spark_rows(lb.fill_labels(wine))


def _folders(spark, out):
    from cuvee.sources import snapshots as snap

    fs, path = snap._fs(spark, f"{out}/changes")
    return sorted(st.getPath().getName() for st in fs.listStatus(path))
