"""Label history, undo, relabelling after the feed, published rebuilds and merged duplicates, on made-up rows."""

from __future__ import annotations

import datetime as dt

from helpers import sf_dir, spark_rows
from cuvee.__main__ import main
from cuvee.plans import commands as cmd
from cuvee.plans import history as hs
from cuvee.plans import labels as lb
from cuvee.plans import publish as pb
from cuvee.plans import reports as rp
from cuvee.sources.catalog import  load_wine

DAY = [dt.datetime(2025, 1, d) for d in range(1, 9)]


def history_tables(spark):
    # Run 1 was published after run 2; run 3 never.
    runs = spark.createDataFrame([(1, DAY[3]), (2, DAY[1]), (3, None), (4, DAY[5])], "run_id bigint, published_at timestamp")
    labels = [
        (2, 10, "a"), (1, 10, "b"), (3, 10, "x"), (4, 10, "a"),
        (2, 11, None), (1, 11, ""), (4, 11, None),
        (2, 12, "k"), (4, 12, "k"),
        (4, 13, "new"), (4, 14, "set"),
    ]
    return runs, spark.createDataFrame(labels, "run_id bigint, id bigint, text_search string")


def test_label_history(spark):
    assert {tuple(r) for r in hs.label_history(*history_tables(spark)).collect()} == {
        (10, 2, "a", DAY[1], DAY[3]), (10, 1, "b", DAY[3], DAY[5]), (10, 4, "a", DAY[5], None),
        (11, 1, "", DAY[3], DAY[5]), (11, 4, None, DAY[5], None),
        (12, 2, "k", DAY[1], None), (13, 4, "new", DAY[5], None), (14, 4, "set", DAY[5], None),
    }


def test_undo_gives_back_what_the_last_run_replaced(spark):
    now = [(10, "a"), (11, None), (12, "k"), (13, "changed since"), (14, "set"), (15, None)]
    wine = spark.createDataFrame(now, "id bigint, text_search string")
    undone = hs.undo_last_run(wine, *history_tables(spark))
    assert {tuple(r) for r in undone.collect()} == {(10, "a", "b"), (11, None, ""), (14, "set", None)}


def test_published_rebuild_repeats_itself(spark, tmp_path):
    wine = load_wine(spark, sf_dir("sf0.001"))
    path, report = pb.rebuild_and_publish(wine, str(tmp_path / "a"))
    once = spark.read.parquet(path)
    again, second = pb.rebuild_and_publish(once, str(tmp_path / "b"))
    assert report == second == {k: v for k, v in rp.summarize_rebuild(wine).first().asDict().items() if k in report}
    assert spark_rows(once) == spark_rows(spark.read.parquet(again))
    labels = {r["id"]: r["after"] for r in lb.rebuild_labels(wine).collect()}
    assert {r["id"]: r["text_search"] for r in once.collect()} == labels


def test_enrich_continues_from_the_command_line(spark, tmp_path):
    root, progress = sf_dir("sf0.001"), str(tmp_path / "progress")
    want = spark_rows(cmd.enrich_catalogue(spark, root))
    wine = load_wine(spark, root)
    # A first run that got through a few batches of labels only.
    cmd.rs.run_batched(spark, wine.where("id < 900"), lb.fill_labels, f"{progress}/labels", 3)
    reports = [main(["enrich", "--root", root, "--mode", "run", "--out", str(tmp_path / o), "--progress", progress], spark) for o in "ab"]
    for report in reports:
        assert spark_rows(spark.read.parquet(report["snapshot"])) == want
        assert report["labels_written"] == wine.where("text_search is null and id > 0").count()
