"""Physical plans: the shot and report jobs stay in the JVM, prune their scans and pre-select before shuffles."""

import os

import pytest

from shotlake.operators import flatten as fl
from shotlake.plans import links, reports, shots

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = {
    "dedup_shots": shots.dedup_shots,
    "club_performance": shots.club_performance,
    "club_dispersion": shots.club_dispersion,
    "player_club_summary": shots.player_club_summary,
    "dispersion_points": shots.dispersion_points,
    "club_trends": shots.club_trends,
    "with_mph": shots.with_mph,
    "flatten_shots": reports.flatten_shots,
    "flatten_combine_groups": reports.flatten_combine_groups,
    "classify_reports": reports.classify_reports,
    "target_club_usage": reports.target_club_usage,
    "resolve_links": links.resolve_links,
    "harvest_urls": links.harvest_urls,
    "read_ledger": links.read_ledger,
}


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_in_the_plan(spark, data_root, name):
    plan = plan_text(JVM_ONLY[name](spark, os.path.join(data_root, "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_merge_limits_each_key_before_the_shuffle(spark, data_root):
    plan = plan_text(shots.dedup_shots(spark, os.path.join(data_root, "sf0.001")))
    before_exchange = plan.split("Exchange hashpartitioning(stroke_id", 1)[1]
    assert "WindowGroupLimit" in before_exchange


def test_club_aggregation_prunes_unused_columns(spark, data_root):
    plan = plan_text(shots.club_performance(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "normalized" not in scan and "group_target" not in scan
    assert "HashAggregate(keys=[club" in plan and "partial_avg" in plan


def test_reading_the_ledger_needs_no_shuffle(spark, data_root):
    plan = plan_text(links.pending_urls(spark, os.path.join(data_root, "sf0.001")))
    assert "Exchange" not in plan


def test_bounded_broadcast_broadcasts_only_within_its_bound(spark):
    from shotlake.operators.joins import bounded_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(10_000).withColumnRenamed("id", "k")
        small = spark.range(50).withColumnRenamed("id", "k")
        within = plan_text(big.join(bounded_broadcast(small, max_rows=50), "k"))
        beyond = plan_text(big.join(bounded_broadcast(small, max_rows=49), "k"))
        assert "BroadcastHashJoin" in within
        assert "BroadcastHashJoin" not in beyond and "SortMergeJoin" in beyond
        assert big.join(bounded_broadcast(small, max_rows=49), "k").count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [reports.flatten_shots, reports.flatten_combine_groups, reports.classify_reports])
def test_each_document_is_parsed_once(spark, data_root, job):
    plan = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("parseJson(") == 1, plan


def test_trend_days_are_broadcast_without_the_size_estimate(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(shots.club_trends(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan


def test_the_merge_for_an_analysis_shuffles_no_metric_maps(spark, data_root):
    df = shots.club_analysis(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan()
    exchanges = [line for line in plan.treeString().splitlines() if "Exchange hashpartitioning(stroke_id" in line]
    assert exchanges
    merged = shots.merged(spark, os.path.join(data_root, "sf0.001"), ["Carry"])
    assert dict(merged.dtypes)["measurement"] == "struct<Carry:double>" and "normalized" not in merged.columns


def test_group_statistics_list_the_strokes_of_a_group_once(spark):
    setting = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 1000)
    try:
        docs = spark.sql("select 'a' as report_id, timestamp'2024-01-01' as landed_at, parse_json(text) as doc, id = 1 as is_combine "
                         "from (select id, string(id) as text from range(2))")
        for flatten in (fl.flatten_groups, fl.flatten_combine_groups):
            assert flatten(docs)._jdf.queryExecution().optimizedPlan().toString().count("$.Strokes") == 1
    finally:
        spark.conf.set(setting, before)
