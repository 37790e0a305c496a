"""Tag jobs against their reference SQL on real and odd tables."""

from __future__ import annotations

import pytest

from helpers import assert_same, sf_dir
from cuvee.plans import commands as cmd
from cuvee.plans import tags_sql as sql

CASES = [
    ("split_tags", sql.SPLIT_TAGS),
    ("canonicalize_tags", sql.CANONICALIZE_TAGS),
    ("exclude_tags", sql.EXCLUDE_TAGS),
    ("dedupe_tags", sql.DEDUPE_TAGS),
    ("merge_tags", sql.MERGE_TAGS),
    ("encode_tags", sql.ENCODE_TAGS),
    ("fill_tags", sql.FILL_TAGS),
    ("fill_tags_preview", sql.FILL_TAGS_PREVIEW),
    ("unfillable_tags", sql.UNFILLABLE_TAGS),
    ("run_summary_fill_tags", sql.RUN_SUMMARY_FILL_TAGS),
    ("tag_frequency", sql.TAG_FREQUENCY),
    ("tag_cooccurrence", sql.TAG_COOCCURRENCE),
    ("unmapped_tags", sql.UNMAPPED_TAGS),
    ("top_unmapped_tags", sql.TOP_UNMAPPED_TAGS),
    ("synonym_conflicts", sql.SYNONYM_CONFLICTS),
    ("synonym_usage", sql.SYNONYM_USAGE),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, query):
    root = sf_dir(folder)
    df = getattr(cmd, name)(spark, root)
    assert_same(df, query, root)
