"""Label, duplicate and report jobs against their reference SQL on real and odd tables."""

from __future__ import annotations

import pytest

from helpers import assert_same, sf_dir
from cuvee.plans import commands as cmd
from cuvee.plans import labels_sql as sql

CASES = [
    ("normalize_text", sql.NORMALIZE_TEXT),
    ("flag_blank", sql.FLAG_BLANK),
    ("compose_label", sql.COMPOSE_LABEL),
    ("compose_label_null_text", sql.COMPOSE_LABEL_NULL_TEXT),
    ("preferred_label", sql.PREFERRED_LABEL),
    ("unique_label", sql.UNIQUE_LABEL),
    ("duplicate_groups", sql.DUPLICATE_GROUPS),
    ("duplicate_size_band", sql.DUPLICATE_SIZE_BAND),
    ("duplicate_ws_names", sql.DUPLICATE_WS_NAMES),
    ("duplicate_size_histogram", sql.DUPLICATE_SIZE_HISTOGRAM),
    ("duplicate_ws_names_nocase", sql.DUPLICATE_WS_NAMES_NOCASE),
    ("duplicate_group_members", sql.DUPLICATE_GROUP_MEMBERS),
    ("flag_duplicate_ws_names", sql.FLAG_DUPLICATE_WS_NAMES),
    ("duplicate_rate_by_winery", sql.DUPLICATE_RATE_BY_WINERY),
    ("duplicate_group_report", sql.DUPLICATE_GROUP_REPORT),
    ("fill_labels", sql.FILL_LABELS),
    ("fill_labels_id_range", sql.FILL_LABELS_ID_RANGE),
    ("rebuild_labels", sql.REBUILD_LABELS),
    ("rebuild_labels_id_range", sql.REBUILD_LABELS_ID_RANGE),
    ("rebuild_labels_preview", sql.REBUILD_LABELS_PREVIEW),
    ("rebuild_labels_nocase", sql.REBUILD_LABELS_NOCASE),
    ("repair_duplicate_groups", sql.REPAIR_DUPLICATE_GROUPS),
    ("repair_duplicate_groups_band", sql.REPAIR_DUPLICATE_GROUPS_BAND),
    ("repair_duplicate_groups_limited", sql.REPAIR_DUPLICATE_GROUPS_LIMITED),
    ("repair_duplicate_groups_id_range", sql.REPAIR_DUPLICATE_GROUPS_ID_RANGE),
    ("label_collisions", sql.LABEL_COLLISIONS),
    ("label_changes_effective", sql.LABEL_CHANGES_EFFECTIVE),
    ("unfillable_labels", sql.UNFILLABLE_LABELS),
    ("label_source_counts", sql.LABEL_SOURCE_COUNTS),
    ("run_summary_rebuild", sql.RUN_SUMMARY_REBUILD),
    ("run_summary_repair_limited", sql.RUN_SUMMARY_REPAIR_LIMITED),
    ("run_summary_fill_labels", sql.RUN_SUMMARY_FILL_LABELS),
    ("blank_profile", sql.BLANK_PROFILE),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, query):
    root = sf_dir(folder)
    df = getattr(cmd, name)(spark, root)
    assert_same(df, query, root)
