"""Stored name counts against plain counting, over several feeds. Feed rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from cuvee.plans import labels as lb
from cuvee.plans import name_counts as nc
from cuvee.sources import snapshots as snap
from cuvee.sources.catalog import UPDATES_SCHEMA, WINE_SCHEMA

T0 = dt.datetime(2025, 1, 1)


def names(wine) -> Counter:
    return Counter(r["ws_name"] for r in wine.select("ws_name").collect() if r["ws_name"])


def feed(spark, rows):
    full = [(k, i, op, "W", f"n{i}", name, None, None, None, T0 + dt.timedelta(hours=h), T0) for k, (i, op, name, h) in enumerate(rows)]
    return spark.createDataFrame(full, UPDATES_SCHEMA)


def catalogue(spark, rows):
    return spark.createDataFrame([(i, "W", f"n{i}", name, *[None] * 6) for i, name in rows], WINE_SCHEMA)


def test_counts_of_another_catalogue_are_refused(spark, tmp_path):
    store = str(tmp_path / "counts")
    nc.update_counts(catalogue(spark, [(1, "A")]), feed(spark, []), store)
    before = snap.current_version(spark, store)
    with pytest.raises(nc.StaleCountsError):
        nc.update_counts(catalogue(spark, [(1, "B")]), feed(spark, [(1, "upsert", "A", 1)]), store)
    assert snap.current_version(spark, store) == before
