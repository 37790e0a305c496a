"""Plan shape, laws between jobs, and the JDBC statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import sf_dir, spark_rows
from cuvee.functions import text as tx
from cuvee.plans import commands as cmd
from cuvee.plans import labels as lb
from cuvee.sources import jdbc
from cuvee.sources.catalog import load_wine


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fill_jobs_push_filters_and_use_no_python(spark):
    root = sf_dir("sf0.01")
    for df in (cmd.fill_labels(spark, root), cmd.fill_tags(spark, root)):
        plan = _plan(df)
        assert "PushedFilters: [IsNotNull(id), GreaterThan(id,0), IsNull(" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fill_jobs_read_only_needed_columns(spark):
    plan = _plan(cmd.fill_labels(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<id:bigint,winery_name:string,name:string,ws_name:string,text_search:string>" in plan


def test_rebuild_counts_names_before_the_range_filter(spark):
    wine = load_wine(spark, sf_dir("sf0.01"))
    whole = {r["id"]: r for r in lb.rebuild_labels(wine).collect()}
    ranged = lb.rebuild_labels(wine, 1000, 50000).collect()
    assert ranged
    for r in ranged:
        assert whole[r["id"]] == r


def test_case_and_collation_variants_only_widen_duplicates(spark):
    root = sf_dir("sf0.01")
    exact = {r["id"]: r["source"] for r in cmd.rebuild_labels(spark, root).collect()}
    for variant in (cmd.rebuild_labels_nocase(spark, root), cmd.rebuild_labels_db_collation(spark, root)):
        got = {r["id"]: r["source"] for r in variant.collect()}
        assert set(got) == set(exact)
        for i, s in exact.items():
            if s == tx.SOURCE_DUP:
                assert got[i] == tx.SOURCE_DUP
            if s == tx.SOURCE_BLANK:
                assert got[i] == tx.SOURCE_BLANK


def test_collation_treats_case_and_accents_as_equal(spark):
    df = spark.createDataFrame(
        [(1, "a", "x", "Château Rouge"), (2, "b", "y", "CHATEAU ROUGE"), (3, "c", "z", "Other")],
        "id bigint, winery_name string, name string, ws_name string",
    ).withColumn("text_search", F.lit(None).cast("string"))
    got = {r["id"]: r["source"] for r in lb.rebuild_labels(df, collation="UNICODE_CI_AI").collect()}
    assert got == {1: tx.SOURCE_DUP, 2: tx.SOURCE_DUP, 3: tx.SOURCE_WS_NAME}


def test_results_do_not_depend_on_partitioning(spark):
    wine = load_wine(spark, sf_dir("odd"))
    one = spark_rows(lb.rebuild_labels(wine.coalesce(1)))
    many = spark_rows(lb.rebuild_labels(wine.repartition(13)))
    assert one == many


def test_range_predicates_cover_every_key_once():
    preds = jdbc.range_predicates([2151, 100, 5000])
    assert preds == [
        "id <= 100 OR id IS NULL",
        "id > 100 AND id <= 2151",
        "id > 2151 AND id <= 5000",
        "id > 5000",
    ]
    assert jdbc.range_predicates([]) == ["1 = 1"]


def test_update_statement_is_one_set_based_update():
    sql = jdbc.update_statement("wine", "wine_stage", "text_search")
    assert sql.startswith("UPDATE wine SET text_search = (SELECT s.after FROM wine_stage s")
    assert "WHERE EXISTS" in sql


@pytest.mark.parametrize("limit", [0, 1, 10])
def test_preview_limits(spark, limit):
    root = sf_dir("sf0.001")
    rows = cmd.rebuild_labels_preview(spark, root, limit=limit).collect()
    full = sorted(cmd.rebuild_labels(spark, root).collect(), key=lambda r: r["id"])
    assert sorted(rows, key=lambda r: r["id"]) == full[:limit]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_collation_rebuild_equals_case_and_accent_blind_brute_force(spark, folder):
    import unicodedata
    from collections import Counter

    def key(s):
        d = unicodedata.normalize("NFD", s)
        return "".join(c for c in d if unicodedata.category(c) != "Mn").casefold()

    root = sf_dir(folder)
    rows = spark.read.parquet(f"{root}/wine.parquet").select("id", "ws_name").collect()
    counts = Counter(key(r["ws_name"]) for r in rows if r["ws_name"] not in (None, ""))
    got = {r["id"]: r["source"] for r in cmd.rebuild_labels_db_collation(spark, root).collect()}
    assert set(got) == {r["id"] for r in rows if r["id"] > 0}
    for r in rows:
        if r["id"] <= 0:
            continue
        w = r["ws_name"]
        if w is None or w.strip() == "":
            want = tx.SOURCE_BLANK
        elif counts[key(w)] >= 2:
            want = tx.SOURCE_DUP
        else:
            want = tx.SOURCE_WS_NAME
        assert got[r["id"]] == want, w


def test_a_name_held_by_a_third_of_the_rows_is_split(spark):
    from cuvee.operators import duplicates as dp

    rows = spark.range(0, 60000, 1, 8).selectExpr("id", "if(id % 3 = 0, 'hot', concat('n', id div 2)) ws_name", "repeat(uuid(), 3) pad")
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        flagged = dp.flag_duplicates(rows, dp.duplicate_values(rows))
        assert flagged.where("ws_name = 'hot' and ws_name_dup").count() == 20000
        flagged.collect()
        assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_rows_without_a_value_are_flagged_where_they_are(spark):
    from cuvee.operators import duplicates as dp

    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "case id % 4 when 0 then 'twice' when 1 then '' end ws_name")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = dp.flag_duplicates(rows, dp.duplicate_values(rows)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(flagged) == 4000 and all(r["ws_name_dup"] == (r["ws_name"] == "twice") for r in flagged)
    assert len({r["task"] for r in flagged if not r["ws_name"]}) == 8


def test_near_duplicate_rows_are_not_sent_through_the_driver(spark):
    assert "Broadcast" not in _plan(cmd.near_duplicate_labels(spark, sf_dir("sf0.001")))


def test_row_local_jobs_do_not_shuffle_a_many_file_table(spark, tmp_path):
    from cuvee.sources.catalog import load

    src = sf_dir("sf0.001")
    root = str(tmp_path)
    cores = spark.sparkContext.defaultParallelism
    load_wine(spark, src).repartition(cores * 2).write.parquet(f"{root}/wine.parquet")
    for name in ("pairing_synonyms", "pairing_exclusions"):
        load(spark, src, name).write.parquet(f"{root}/{name}.parquet")
    for df in (cmd.fill_labels(spark, root), cmd.fill_tags(spark, root), cmd.merge_tags(spark, root)):
        assert "Exchange" not in _plan(df)


def test_duplicate_sides_aggregate_before_the_shuffle(spark):
    root = sf_dir("sf0.01")
    for df in (cmd.rebuild_labels(spark, root), cmd.repair_duplicate_groups(spark, root)):
        plan = _plan(df)
        assert "partial_count(1)" in plan
        below = plan[plan.index("partial_count(1)"):]
        assert "FileScan" in below
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
