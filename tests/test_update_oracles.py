"""Change-feed and snapshot jobs against their reference SQL, plus publication laws."""

from __future__ import annotations

import tempfile

import pytest

from helpers import assert_same, sf_dir, spark_rows
from cuvee.operators import changes as ch
from cuvee.plans import commands as cmd
from cuvee.plans import publish as pb
from cuvee.plans import updates_sql as sql
from cuvee.sources import snapshots as snap
from cuvee.sources.catalog import load_wine

CASES = [
    ("validate_wine_updates", sql.VALIDATE_WINE_UPDATES),
    ("dedupe_wine_updates", sql.DEDUPE_WINE_UPDATES),
    ("latest_wine_updates", sql.LATEST_WINE_UPDATES),
    ("update_tie_report", sql.UPDATE_TIE_REPORT),
    ("merge_wine_updates", sql.MERGE_WINE_UPDATES),
    ("apply_label_changes", sql.APPLY_LABEL_CHANGES),
    ("apply_tag_changes", sql.APPLY_TAG_CHANGES),
    ("enrich_catalogue", sql.ENRICH_CATALOGUE),
    ("refresh_after_updates", sql.REFRESH_AFTER_UPDATES),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, query):
    root = sf_dir(folder)
    df = getattr(cmd, name)(spark, root)
    assert_same(df, query, root)


def test_rerun_gives_same_table_and_publishes_versions(spark):
    root = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="cuvee-merge-")
    first = spark_rows(cmd.merge_wine_updates(spark, root, out=out))
    second = spark_rows(cmd.merge_wine_updates(spark, root, out=out))
    assert first == second
    assert snap.current_version(spark, f"{out}/catalogue") is not None


def test_repeated_change_ids_fail_and_publish_nothing(spark):
    wine = load_wine(spark, sf_dir("sf0.001"))
    changes = cmd.lb.repair_duplicate_groups(wine)
    doubled = changes.unionByName(changes.limit(1))
    out = tempfile.mkdtemp(prefix="cuvee-apply-")
    with pytest.raises(ch.DuplicateChangeError):
        pb.apply_and_publish(wine, doubled, "text_search", out)
    assert snap.current_version(spark, out) is None


def test_enrich_is_idempotent(spark):
    root = sf_dir("odd")
    once = cmd.enrich_catalogue(spark, root)
    syn, exc = cmd._vocab_tables(spark, root)
    out = tempfile.mkdtemp(prefix="cuvee-enrich-")
    path, _ = pb.enrich_and_publish(once, syn, exc, out)
    assert spark_rows(spark.read.parquet(path)) == spark_rows(once)
