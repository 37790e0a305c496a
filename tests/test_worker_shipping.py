"""Python that runs on the workers is shipped by value, so workers need no install of this package.

A fresh process runs from an empty folder with the package only on the
driver's path; the accent-folding UDF and a stateful stream must still work.
(The streams keep their state in Spark's own aggregation, so they run no
Python on the workers at all.)
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = f"""
import sys, tempfile
sys.path.insert(0, {REPO!r})
from pyspark.sql import functions as F
from cuvee.session import local_session
from cuvee.functions import text as tx
from cuvee.sources.catalog import WINE_SCHEMA
from cuvee.streaming import jobs
spark = local_session(cores="2", partitions=2)
df = spark.createDataFrame([("  Château  Él ",), (None,)], "s string")
print("FOLD", [r[0] for r in df.select(tx.fold("s")).collect()])
base = tempfile.mkdtemp()
rows = [(1, "A", "x", "Same", None, None, None, None, None, None), (2, "B", "y", "Same", None, None, None, None, None, None)]
spark.createDataFrame(rows, WINE_SCHEMA).write.parquet(base + "/in")
got = sorted(tuple(r) for r in jobs.run_rebuild_labels(spark, base + "/in", base + "/job").collect())
print("STREAM", got)
"""


def test_udf_and_streams_run_without_package_on_workers():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory() as cwd:
        out = subprocess.run(
            [sys.executable, "-c", SCRIPT], cwd=cwd, env=env, capture_output=True, text=True, timeout=600
        )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "FOLD ['chateau el', None]" in out.stdout
    assert "STREAM [(1, 'winery+name(ws_name_dup)', 'A x'), (2, 'winery+name(ws_name_dup)', 'B y')]" in out.stdout
