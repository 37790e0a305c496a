"""The manifest against a plain recursive tree. All rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cuvee.llm import merkle_manifest as mm

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, copy string, root int, item string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands before and after it on every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    root, paths = climb([digest(*r) for r in runs])
    return root, [[("".join(r[:k]), "".join(r[k + 1 :])), *paths[j]] for j, r in enumerate(runs) for k in range(len(r))]


def brute_force(rows) -> list[tuple]:
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for g in order:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
    trees = {g: climb([leaf(r, r[4]) for r in groups[g]]) for g in order}
    root, tops = climb([trees[g][0] for g in order])
    out = []
    for g, top in zip(order, tops):
        for r, own in zip(groups[g], trees[g][1]):
            path, folded = own + top, leaf(r, r[5])
            for before, after in path:
                folded = digest(before, folded, after)
            out.append((r[0], leaf(r, r[4]), trees[g][0], root, "".join(a + b for a, b in path), folded))
    return out


@pytest.mark.parametrize("sizes", [[1], [17], [1, 16, 257], [5000, 2, 256, 272, *[1] * 20]])
def test_proofs_match_a_plain_tree(spark, sizes):
    rng = random.Random(sum(sizes))
    rows = []
    for s, n in enumerate(sizes):
        source = [None, "", "b", "B", "é", "-"][s] if s < 6 else f"s{s}"
        for _ in range(n):
            text = rng.choice([None, "", "Text É", "long " * 50])
            copy = text if rng.random() < 0.8 else rng.choice([None, "other"])
            rows.append((len(rows) * 7 % 6007, source, rng.choice([None, "en"]), len(text or ""), text, copy, 1, "x"))
    rng.shuffle(rows)
    got = mm.prove_rows(spark.createDataFrame(rows, SCHEMA), received={"text": "copy"}).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows))


def test_odd_rows(spark):
    rows = [(3, "s", "en", 1, "a", "a", 1, "x")] * 3 + [(None, "s", None, None, None, "b", 1, "x"), (3, "s", "en", 1, "b", None, 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mm.prove_rows(df, received={"text": "copy"}).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute_force(rows), key=str)
    unchanged = mm.prove_rows(df)
    assert unchanged.where(F.col("folded_root") != F.col("root")).count() == 0
    assert mm.prove_rows(df.limit(0)).collect() == []
