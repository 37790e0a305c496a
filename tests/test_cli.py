"""The command line: dry runs write nothing; real runs publish the applied change set."""

from __future__ import annotations

import tempfile

from helpers import sf_dir, spark_rows
from cuvee.__main__ import main
from cuvee.plans import commands as cmd
from cuvee.sources import snapshots as snap


def test_test_mode_shows_one_row_by_default(spark, capsys):
    root = sf_dir("sf0.001")
    assert main(["rebuild-labels", "--root", root, "--mode", "test"], spark) == {"shown": 1}
    assert main(["repair-groups", "--root", root, "--mode", "test", "--limit", "3"], spark) == {"shown": 3}
    assert main(["fill-tags", "--root", root, "--mode", "test", "--limit", "0"], spark) == {"shown": 0}
    assert capsys.readouterr().out.count("\n") == 4


def test_run_mode_publishes_the_repair(spark):
    root = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="cuvee-cli-")
    report = main(["repair-groups", "--root", root, "--mode", "run", "--out", out], spark)
    assert snap.current_version(spark, out) == report["snapshot"]
    published = spark.read.parquet(report["snapshot"])
    assert spark_rows(published) == spark_rows(cmd.apply_label_changes(spark, root))
    assert report["updated"] == cmd.repair_duplicate_groups(spark, root).count()


def test_run_mode_rejects_repeated_ids(spark, tmp_path):
    import pytest

    from cuvee.sources.catalog import KeyCheckError, load_wine

    wine = load_wine(spark, sf_dir("sf0.001"))
    root = tmp_path / "catalogue"
    # Made-up damage for the test: one id appears twice.
    wine.unionByName(wine.limit(1)).write.parquet(str(root / "wine.parquet"))
    with pytest.raises(KeyCheckError):
        main(["fill-labels", "--root", str(root), "--mode", "run", "--out", str(tmp_path / "out")], spark)


def test_run_mode_enrich_and_merge_publish_the_same_tables_as_the_jobs(spark):
    root = sf_dir("sf0.001")
    for job, reference in (("enrich", cmd.enrich_catalogue), ("merge-updates", cmd.merge_wine_updates)):
        out = tempfile.mkdtemp(prefix="cuvee-cli-")
        report = main([job, "--root", root, "--mode", "run", "--out", out], spark)
        assert spark_rows(spark.read.parquet(report["snapshot"])) == spark_rows(reference(spark, root))
