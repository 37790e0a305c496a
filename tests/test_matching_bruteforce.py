"""Sketches, fuzzy names, clusters and near-duplicates against brute-force Python.

The brute-force versions read the same small tables into Python and compute
each result directly: all pairs, plain dictionaries and a union-find.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from helpers import sf_dir
from cuvee.plans import commands as cmd


def py_norm(s):
    return None if s is None else " ".join(s.split())


def py_blank(s):
    return s is None or s.strip() == ""


def py_fold(s):
    if s is None:
        return None
    low = py_norm(s).lower()
    return "".join(ch for ch in unicodedata.normalize("NFD", low) if unicodedata.category(ch) != "Mn")


def py_url(u):
    if u is None:
        return None
    x = py_norm(u).lower().split("?", 1)[0]
    return x.rstrip("/")


def py_grams(x):
    return {x} if len(x) < 3 else {x[i : i + 3] for i in range(len(x) - 2)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table(request, spark):
    root = sf_dir(request.param)
    rows = spark.read.parquet(f"{root}/wine.parquet").select("id", "winery_name", "name", "ws_name", "ws_url").collect()
    return root, [r.asDict() for r in rows]


def test_approx_distinct_within_five_percent(spark, table):
    root, rows = table
    named = [r["ws_name"] for r in rows if r["ws_name"] not in (None, "")]
    got = cmd.approx_distinct_ws_names(spark, root).first()
    assert got["n_rows"] == len(named)
    exact = len(set(named))
    assert abs(got["n_distinct"] - exact) <= 0.05 * exact


def test_heavy_names_meet_the_bounds(spark, table):
    root, rows = table
    counts = Counter(r["ws_name"] for r in rows if r["ws_name"] not in (None, ""))
    n = sum(counts.values())
    got = {r["ws_name"]: r["est_count"] for r in cmd.approx_heavy_ws_names(spark, root).collect()}
    for name, c in counts.items():
        if c >= 0.001 * n:
            assert name in got
    for name, est in got.items():
        assert counts[name] >= (0.001 - 0.0002) * n
        assert abs(est - counts[name]) <= 0.0002 * n


def test_fuzzy_names(spark, table):
    root, rows = table
    by_key = defaultdict(Counter)
    for r in rows:
        if not py_blank(r["ws_name"]):
            by_key[py_fold(r["ws_name"])][r["ws_name"]] += 1
    want = {
        k: (sum(c.values()), len(c), sorted(c, key=lambda s: s.encode("utf-8")))
        for k, c in by_key.items()
        if len(c) >= 2
    }
    got = {r["name_key"]: (r["cnt"], r["n_spellings"], list(r["spellings"])) for r in cmd.fuzzy_duplicate_ws_names(spark, root).collect()}
    assert got == want


def test_clusters_equal_union_find(spark, table):
    root, rows = table
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_holder = {}
    for r in rows:
        keys = []
        u = py_url(r["ws_url"])
        if not py_blank(u):
            keys.append(("u", u))
        fw, fn = py_fold(r["winery_name"]), py_fold(r["ws_name"])
        if not py_blank(fw) and not py_blank(fn):
            keys.append(("n", fw, fn))
        for k in keys:
            if k in first_holder:
                union(first_holder[k], r["id"])
            else:
                first_holder[k] = r["id"]
    members = defaultdict(list)
    for r in rows:
        members[find(r["id"])].append(r["id"])
    want = {}
    for ids in members.values():
        if len(ids) >= 2:
            for i in ids:
                want[i] = (min(ids), len(ids))
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in cmd.duplicate_clusters(spark, root).collect()}
    assert got == want


def test_near_duplicates_equal_all_pairs(spark, table):
    root, rows = table
    # Labels have tests of their own, with expected values written out.
    labels = {r["id"]: r["label"] for r in cmd.preferred_label(spark, root).collect()}
    by_producer = defaultdict(list)
    for r in rows:
        g = py_fold(r["winery_name"])
        f = py_fold(labels[r["id"]])
        if not py_blank(g) and f is not None:
            by_producer[g].append((r["id"], f))
    want = {}
    for members in by_producer.values():
        for (ia, fa), (ib, fb) in combinations(members, 2):
            if fa == fb:
                continue
            ga, gb = py_grams(fa), py_grams(fb)
            s = len(ga & gb) / len(ga | gb)
            if s >= 0.8:
                want[(min(ia, ib), max(ia, ib))] = s
    got = {}
    for r in cmd.near_duplicate_labels(spark, root).collect():
        key = (r["id_a"], r["id_b"])
        assert key not in got
        got[key] = r["similarity"]
    assert set(got) == set(want)
    for k, s in want.items():
        assert math.isclose(got[k], s, rel_tol=1e-12)


def test_match_model_accuracy_on_holdout(spark):
    root = sf_dir("sf0.01")
    scored = {r["pair_id"]: r for r in cmd.duplicate_match_model(spark, root).collect()}
    labels = spark.read.parquet(f"{root}/wine_match_labels.parquet").collect()
    holdout = [r for r in labels if r["pair_id"] % 5 == 0]
    assert set(scored) == {r["pair_id"] for r in holdout}
    judged = [r for r in holdout if r["same_wine"] is not None]
    right = sum(1 for r in judged if scored[r["pair_id"]]["predicted"] == r["same_wine"])
    assert right / len(judged) >= 0.85
    for r in scored.values():
        assert 0.0 <= r["p_same"] <= 1.0
        assert r["predicted"] == (r["p_same"] >= 0.5)


def test_long_chains_converge_in_few_rounds(spark):
    from pyspark.sql import functions as F

    from cuvee.operators.clusters import components

    # Made-up links: row i shares key i with row i + 1, one chain of 513 rows.
    n = 512
    links = spark.range(n).select(F.col("id"), F.col("id").alias("key")).unionByName(
        spark.range(1, n + 1).select(F.col("id"), (F.col("id") - 1).alias("key"))
    )
    got = components(links, "id", "key")
    assert got.count() == n + 1
    assert got.select("component").distinct().collect()[0][0] == 0
