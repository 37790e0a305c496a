"""Catalogue versions and search changes against plain loops over the same rows."""

from __future__ import annotations

import pytest

from helpers import sf_dir
from cuvee.plans import publish as pb
from cuvee.plans import versions as vs
from cuvee.sources.catalog import load, load_wine


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_changes_turn_the_old_index_into_the_new(spark, folder, tmp_path):
    root = sf_dir(folder)
    wine, updates = load_wine(spark, root), load(spark, root, "wine_updates")
    vocabulary = load(spark, root, "pairing_synonyms"), load(spark, root, "pairing_exclusions")
    path, _ = pb.refresh_and_publish(wine, updates, *vocabulary, str(tmp_path))
    new_table = spark.read.parquet(path)
    index = lambda df: {r["id"]: (r["text_search"], r["pairing"]) for r in df.where("deleted_at is null").collect() if (r["text_search"] or "").strip()}
    old, new = index(wine), index(new_table)
    want = {(i, "add", *e) for i, e in new.items() if i not in old} | {(i, "remove", None, None) for i in old if i not in new}
    want |= {(i, "replace", *e) for i, e in new.items() if i in old and old[i] != e}
    got = [tuple(r) for r in vs.search_changes(wine, updates, *vocabulary).collect()]
    assert len(got) == len(want) and set(got) == want and {a for _, a, *_ in want} == {"add", "replace", "remove"}
    assert vs.search_changes(new_table, updates, *vocabulary).count() == 0
