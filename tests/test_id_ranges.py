"""Snapshots in id ranges, read off the statistics of their files. Rows are made up for the tests."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq
import pytest

from helpers import sf_dir, spark_rows
from cuvee.plans import commands as cmd
from cuvee.plans import publish as pb
from cuvee.sources import ranges as rg
from cuvee.sources import snapshots as snap
from cuvee.sources.catalog import WINE_SCHEMA, load, load_wine


def file_ranges(path: str) -> list[tuple[int, int]]:
    """Smallest and largest id of each file with rows, in ascending order."""
    out = []
    for f in glob.glob(f"{path}/*.parquet"):
        meta = pq.read_metadata(f)
        if meta.num_rows:
            at = meta.schema.names.index("id")
            stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
            out.append((min(s.min for s in stats), max(s.max for s in stats)))
    return sorted(out)


def disjoint(ranges) -> bool:
    return all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_range_numbers(spark):
    for bounds in ([], [5], [rg.LOWEST, 3, 3, 9], list(range(0, 100, 7))):
        got = spark.range(-2, 110).select("id", rg.range_of("id", bounds).alias("r")).collect()
        assert all(r["r"] == sum(b < r["id"] for b in bounds) for r in got)


@pytest.mark.parametrize("job", ["merge_wine_updates", "apply_label_changes", "enrich_catalogue", "refresh_after_updates", "publish_label_rebuild"])
def test_files_of_published_catalogues_do_not_overlap(spark, job, tmp_path):
    getattr(cmd, job)(spark, sf_dir("sf0.001"), out=str(tmp_path))
    root = str(tmp_path / "catalogue") if job in ("merge_wine_updates", "refresh_after_updates") else str(tmp_path)
    ranges = file_ranges(snap.current_version(spark, root))
    assert len(ranges) > 3 and disjoint(ranges)


@pytest.mark.parametrize("n", [0, 1, 3, 4, 103])
def test_workers_get_equal_shares(spark, n, tmp_path):
    rng = random.Random(n)
    # Ids are bunched, so ranges of equal width would be unequal in rows.
    ids = sorted(rng.sample(range(-5, 100), n // 2) + rng.sample(range(10**6, 10**12), n - n // 2))
    rows = [(i, None, None, None, None, None, rng.choice([None, ""]), None, None, rng.choice([None, "x"])) for i in rng.sample(ids, n)]
    wine = spark.createDataFrame(rows, WINE_SCHEMA)
    path, report = pb.publish_by_id_range(wine, str(tmp_path))
    want = {}
    for k, row in enumerate(sorted(rows), 1):
        want.setdefault(-(-4 * k // n), []).append(row)
    assert sorted(map(tuple, report.collect())) == [
        (w, r[0][0], r[-1][0], len(r), sum(x[6] is None for x in r), sum(x[9] is None for x in r)) for w, r in sorted(want.items())
    ]
    assert snap.current_version(spark, str(tmp_path)) == path and spark_rows(spark.read.parquet(path)) == spark_rows(wine)
    ranges = file_ranges(path)
    assert disjoint(ranges) and all(sum(r[0][0] <= lo and hi <= r[-1][0] for r in want.values()) == 1 for lo, hi in ranges)


def test_enrich_report_is_true_of_the_published_table(spark, tmp_path):
    root = sf_dir("sf0.001")
    report = {r["column_name"]: r for r in cmd.run_summary_enrich_catalogue(spark, root, out=str(tmp_path)).collect()}
    wine, published = load_wine(spark, root), snap.read_published(spark, str(tmp_path))
    for column in ("text_search", "pairing"):
        selected = {r["id"] for r in wine.where(f"{column} is null and id > 0").collect()}
        left = {r["id"] for r in published.where(f"{column} is null and id > 0").collect()}
        assert tuple(report[column]) == (column, len(selected), len(selected), len(left), max(selected))
    again, seen = pb.enrich_and_publish(published, load(spark, root, "pairing_synonyms"), load(spark, root, "pairing_exclusions"), str(tmp_path / "b"))
    assert (seen["labels_selected"], seen["tags_selected"]) == (report["text_search"]["null_results"], report["pairing"]["null_results"])
