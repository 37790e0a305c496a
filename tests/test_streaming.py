"""Streaming jobs: results equal the batch jobs, and a restart neither loses nor repeats work.

Rows are made up for the tests. Each test writes a first set of arrival files,
runs the stream to the end of what has arrived, adds more files, and runs again
with the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from helpers import spark_rows
from cuvee.plans import labels as lb
from cuvee.plans import publish as pb
from cuvee.sources.catalog import WINE_SCHEMA
from cuvee.streaming import jobs


def _wine(spark, rows):
    full = [(i, w, n, p, None, None, t, None, None, None) for (i, w, n, p, t) in rows]
    return spark.createDataFrame(full, WINE_SCHEMA)


FIRST = [
    (1, "Acme", "Red", "Solo", None),
    (2, "Bora", "White", "Twin", None),
    (3, "Cima", "Rose", " ", None),
    (4, "Duna", "Brut", "Late", "kept"),
    (10, "Gale", "Pet", "Echo", None),
]
SECOND = [
    (5, "Elm", "Cava", "Twin", None),
    (6, "Fir", "Sec", "Late", None),
    (0, "Zero", "Nul", "Solo", None),
    (7, None, None, None, None),
    # Arrives later with a smaller id than the first row named Echo.
    (8, "Hill", "Nat", "Echo", None),
]


def test_label_streams_survive_a_restart(spark):
    base = tempfile.mkdtemp(prefix="cuvee-stream-")
    src = f"{base}/arrivals"
    _wine(spark, FIRST).coalesce(1).write.mode("append").parquet(src)
    fill1 = spark_rows(jobs.run_fill_labels(spark, src, f"{base}/fill"))
    rebuild1 = {r["id"]: r["after"] for r in jobs.run_rebuild_labels(spark, src, f"{base}/rebuild").collect()}
    assert rebuild1[2] == "Twin"
    assert rebuild1[10] == "Echo"
    _wine(spark, SECOND).coalesce(1).write.mode("append").parquet(src)
    fill2 = jobs.run_fill_labels(spark, src, f"{base}/fill")
    rebuild2 = jobs.run_rebuild_labels(spark, src, f"{base}/rebuild")
    whole = _wine(spark, FIRST + SECOND)
    assert fill2.count() == fill2.select("id").distinct().count()
    assert spark_rows(fill2) == spark_rows(lb.fill_labels(whole))
    assert len(fill1) < fill2.count()
    # The sink's rows are a change set, so they go into the catalogue like those of a batch fill.
    path, report = pb.apply_and_publish(whole, fill2, "text_search", f"{base}/catalogue")
    labels = {r["id"]: r["text_search"] for r in spark.read.parquet(path).collect()}
    assert labels == {0: None, 1: "Solo", 2: "Twin", 3: "Cima Rose", 4: "kept", 5: "Twin", 6: "Late", 7: None, 8: "Echo", 10: "Echo"}
    assert report["written"] == fill2.count()
    want = lb.rebuild_labels(whole).select("id", "source", "after")
    assert spark_rows(rebuild2) == spark_rows(want)
    assert {r["id"]: r["after"] for r in rebuild2.collect()}[10] == "Gale Pet"


def _update(change_id, wid, op, name, changed, received):
    return (change_id, wid, op, "W", name, name, None, None, None, changed, received)


T0 = dt.datetime(2025, 1, 1)


def test_unique_label_is_given_up_when_the_name_repeats_on_another_row(spark):
    # Row 10 came first, but a clock that ran behind made row 11 the name's first row.
    revisions = spark.createDataFrame(
        [(10, "dup", "A Echo", 0, None), (10, "ws_name", "Echo", 1, "Echo"), (11, "dup", "B Echo", 0, None), (11, "dup", "B Echo", 2, "Echo")],
        jobs.REBUILD_OUT,
    )
    assert {(r["id"], r["after"]) for r in jobs.current_labels(revisions).collect()} == {(10, "A Echo"), (11, "B Echo")}


def test_only_labels_that_are_names_are_looked_up_among_repeated_names(spark):
    rows = "id", "if(id % 2 = 0, 'dup', 'ws_name') source", "'label' after", "cast(id % 3 as int) rev", "if(id % 3 = 0, null, string(id)) name"
    plan = jobs.current_labels(spark.range(100).selectExpr(*rows))._jdf.queryExecution().executedPlan().toString()
    lookups = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert lookups and not any("% 3" in line or "rev" in line for line in lookups)
