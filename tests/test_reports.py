"""Reports over a small made-up catalogue, with every figure worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cuvee.plans import commands as cmd
from cuvee.plans import reports as rp
from cuvee.sources.catalog import EXCLUSIONS_SCHEMA, SYNONYMS_SCHEMA, UPDATES_SCHEMA, WINE_SCHEMA, load_wine

T = [dt.datetime(2025, 1, d) for d in range(1, 4)]
NO_VALUES = [None] * 6
TABLES = {
    "wine": (
        [
            (1, "Acme", "Red", "Solo", "u", None, None, "Beef,Fish , odd", "Pie", None),
            (2, "Acme", "Red", "Twin", "u", None, "Twin", "beef", None, None),
            (3, "Acme", "White", "Twin", "u", T[0], "Acme White", None, "Snacks", '["x"]'),
            (4, "Bora", "", " ", "", None, "", "(a, b), Odd", None, None),
            (5, None, None, None, None, None, None, " , ", " ", None),
            (6, "Acme", "White", "Twin", "u", None, "Acme White", "Fish, BEEF", "Fish", ""),
        ],
        WINE_SCHEMA,
    ),
    "pairing_synonyms": ([(1, "Beef", "Meat"), (2, " BEEF ", "Veal"), (3, "Meat", "Flesh"), (4, "pie", "Pastry")], SYNONYMS_SCHEMA),
    "pairing_exclusions": ([("snacks",)], EXCLUSIONS_SCHEMA),
    "wine_updates": (
        [
            (1, 7, "upsert", *NO_VALUES, T[0], T[0]),
            (1, 7, "upsert", *NO_VALUES, T[0], T[0]),
            (2, 7, "delete", *NO_VALUES, T[1], T[1]),
            (3, 7, "upsert", *NO_VALUES, T[1], T[2]),
            (4, 8, "upsert", *NO_VALUES, T[1], T[2]),
            (5, 8, "UPSERT", *NO_VALUES, T[1], T[2]),
        ],
        UPDATES_SCHEMA,
    ),
}

EXPECTED = {
    "duplicate_rate_by_winery": [("Acme", 4, 3, 3, 1), ("Bora", 1, 0, 0, 0), (None, 1, 0, 0, 0)],
    "duplicate_group_report": [("Acme", "Twin", "u", 3, [2, 3, 6], 1, ["Acme Red", "Acme White"])],
    "duplicate_size_histogram": [(3, 1, 3)],
    "label_collisions": [("Acme White", 2, [3, 6])],
    "label_source_counts": [("winery+name(ws_name_blank)", 2, 1, 1), ("winery+name(ws_name_dup)", 3, 0, 1), ("ws_name", 1, 0, 1)],
    # Column, then NULL, empty, blank and badly spaced values, and the longest value.
    "blank_profile": [
        ("winery_name", 1, 0, 0, 0, 4), ("name", 1, 1, 0, 0, 5), ("ws_name", 1, 0, 1, 0, 4), ("ws_url", 1, 1, 0, 0, 1),
        ("text_search", 2, 1, 0, 0, 10), ("vv_parings", 1, 0, 0, 1, 15), ("ws_paring", 2, 0, 1, 0, 6), ("pairing", 4, 1, 0, 0, 5),
    ],
    "run_summary_rebuild": [(6, 6, 6, 6, 1, 1, 3, 2)],
    "run_summary_repair_limited": [(6, 3, 3, 6, 1)],
    "run_summary_fill_labels": [(2, 2, 1, 5)],
    "run_summary_fill_tags": [(4, 4, 1, 0, 3, 5)],
    "run_summary_enrich_catalogue": [("text_search", 2, 2, 1, 5), ("pairing", 4, 4, 1, 5)],
    "unmapped_tags": [("fish", 3, 2), ("odd", 2, 2), ("(a, b)", 1, 1)],
    "top_unmapped_tags": [(1, "fish", 3, 2), (2, "odd", 2, 2), (3, "(a, b)", 1, 1)],
    "tag_frequency": [("Meat", 3), ("Fish", 2), ("odd", 1), ("Odd", 1), ("Pastry", 1), ("(a, b)", 1)],
    "tag_cooccurrence": [
        ("Fish", "Meat", 2), ("Fish", "odd", 1), ("Fish", "Pastry", 1), ("Meat", "odd", 1), ("Meat", "Pastry", 1), ("Pastry", "odd", 1), ("(a, b)", "Odd", 1),
    ],
    "synonym_conflicts": [(1, "chain", "Beef", "Meat", 3), (2, "shadowed", " BEEF ", "Veal", 1)],
    "synonym_usage": [(1, "Beef", "Meat", 3), (2, " BEEF ", "Veal", 0), (3, "Meat", "Flesh", 0), (4, "pie", "Pastry", 1)],
    "dedupe_wine_updates": TABLES["wine_updates"][0][1:],
    "update_tie_report": [(7, T[1], 2, 3)],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalogue"))
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED)
def test_figures(spark, root, job):
    got = [tuple(r) for r in getattr(cmd, job)(spark, root).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED[job], key=str)


@pytest.mark.parametrize("limit,report", [(0, (6, 0, 0, 6, 1)), (1, (2, 1, 1, 2, 1)), (2, (3, 2, 2, 3, 1)), (3, (6, 3, 3, 6, 1))])
def test_a_limited_repair_stops_at_its_last_row(spark, root, limit, report):
    assert tuple(rp.summarize_repair_limited(load_wine(spark, root), limit).first()) == report
