"""Small hand-worked cases that pin down exact rules: categories, units, targets, links, detection, statistics.

Every row is built here; links, ids and players are made up for the test.
"""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shotlake.functions.metrics import club_category, mph
from shotlake.functions.urls import group_ids, harvest, report_id_of
from shotlake.operators import combine as cmb
from shotlake.operators import dedup
from shotlake.operators import flatten as fl
from shotlake.operators.distributions import histogram
from shotlake.operators.quantiles import box_stats


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def _values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_club_categories_follow_the_ordered_substring_rules(spark):
    df = _one_column(spark, ["PitchingWedge", "11Wood", "4Hybrid", "7Iron", "Putter", "X", None])
    assert _values(df, club_category("v")) == [
        "Fairway Woods", "Driver", "Hybrids", "Irons", "Putter", "Other", "Unknown"]


def test_speed_in_miles_per_hour(spark):
    assert _values(_one_column(spark, [40.0], "double"), mph("v"))[0] == pytest.approx(89.4776, abs=1e-4)


def test_links_found_in_text(spark):
    df = _one_column(spark, ["see http://b.test/~u now", "(http://d.test/)."])
    assert _values(df, harvest("v")) == [["http://b.test/"], ["http://d.test/)."]]


def test_report_id_of_a_link(spark):
    df = _one_column(spark, ["https://x.test/?r=x&ReportId=y", "https://x.test/?r=&r=z",
                             "https://x.test/?r=a%20b+c", "https://x.test/?reportid=x"])
    assert _values(df, report_id_of("v")) == ["y", "z", "a b c", None]


def test_group_ids_of_a_link(spark):
    df = _one_column(spark, ["https://x.test/?r=R1&sgos%5B%5D=g1&sgos%5B%5D=&sgos%5B%5D=g2",
                             "https://x.test/?sgos[]=g1"])
    assert _values(df, group_ids("v")) == [["g1", "g2"], []]


def test_skills_test_detection(spark):
    docs = [{"CombineScore": None, "StrokeGroups": []},
            {"StrokeGroups": [{"Target": "60"}]},
            {"StrokeGroups": [{"Name": "60 Yards"}]},
            {"StrokeGroups": [{"Target": "S;60"}]},
            {}]
    df = _one_column(spark, [json.dumps(d) for d in docs]).select(F.parse_json("v").alias("doc"))
    assert _values(df, fl.combine_flag("doc")) == [True, True, True, False, False]


def test_documents_are_classified_once(spark):
    """A flag that stands beside the documents is read instead of searching them again."""
    current = spark.createDataFrame([("r1", json.dumps({"StrokeGroups": [{"Target": "60"}]}))], "report_id string, payload string").select(
        "report_id", F.current_timestamp().alias("landed_at"), F.parse_json("payload").alias("doc"))
    flagged = fl.with_combine_flag(current)
    assert flagged.first()["is_combine"] and fl.with_combine_flag(flagged).columns == flagged.columns
    assert fl.flatten_groups(flagged).count() == 0 and fl.flatten_combine_groups(flagged).count() == 1
    assert fl.flatten_groups(flagged.withColumn("is_combine", F.lit(False))).count() == 1


def test_combine_date_needs_a_time(spark):
    doc = {"Id": "c1", "CombineScore": 70.0, "Date": "2025-01-02", "StrokeGroups": []}
    current = spark.createDataFrame([("c1", json.dumps(doc))], "report_id string, payload string").select(
        "report_id", F.parse_json("payload").alias("doc"))
    assert fl.combine_header(current).select("combine_date").collect()[0][0] is None


def test_null_stroke_ids_are_kept_or_collapsed(spark):
    rows = spark.createDataFrame([("r1", 0, 0, None, "2025-01-01"), ("r1", 0, 1, None, "2025-01-01")],
                                 "report_id string, group_pos bigint, stroke_pos bigint, stroke_id string, "
                                 "group_date string")
    assert dedup.merge_shots(rows).count() == 2
    assert dedup.merge_shots(rows, null_keys="collapse").count() == 1


def test_box_statistics_of_a_small_sample(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 5, 100)], "g string, v double")
    r = box_stats(df, ["g"], "v").collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (2.25, 3.5, 4.75)
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1.0, 5.0, 1)


def test_histogram_edges_and_counts(spark):
    df = _one_column(spark, [30.0, 32.0, 34.0, 36.0, 38.0, 40.0, 42.0, 46.0], "double")
    rows = histogram(df, "v").orderBy("bin").collect()
    assert [r["low"] for r in rows] + [rows[-1]["high"]] == [30.0, 34.0, 38.0, 42.0, 46.0]
    assert [r["count"] for r in rows] == [2, 2, 2, 2]


def test_score_trend_weighs_each_surviving_group(spark):
    groups = [("r1", i, "2025-03-01", f"S;{60 + 10 * i}", "Ana Test", 3, 60.0) for i in range(3)]
    groups.append(("r2", 0, "2025-03-01", "S;150", "Ana Test", 3, 80.0))
    df = spark.createDataFrame(groups, "report_id string, group_pos bigint, date string, target string, "
                                       "player_name string, num_strokes bigint, combine_score double")
    r = cmb.combine_score_trend(df).collect()[0]
    assert (r["mean_score"], r["groups"]) == (65.0, 4)


def test_thin_dates_spread_eight_of_ten(spark):
    medians = spark.createDataFrame([(date(2025, 1, 1) + timedelta(days=i),) for i in range(10)],
                                    "session_date date")
    assert [r["position"] for r in cmb.thin_dates(medians).orderBy("position").collect()] == [0, 1, 2, 3, 5, 6, 7, 9]


def test_common_targets_keep_the_shortest_and_driver(spark):
    targets = [str(y) for y in range(60, 160, 10)] + ["Driver"]
    medians = spark.createDataFrame([(date(2025, 1, 1), t, 50.0) for t in targets],
                                    "session_date date, target string, median_score double")
    kept = {r["target"] for r in cmb.common_targets(medians).collect()}
    assert kept == {"60", "70", "80", "90", "100", "110", "120", "130", "Driver"}


def test_repeated_header_keeps_the_last_cell():
    from shotlake.sources.html import read_page

    found = read_page("<table><tr><th>a</th><th>b</th><th>a</th></tr><tr><td>1</td><td>2</td><td>3</td><td>4</td></tr>"
                      "</table>")
    assert [t["cells"] for t in found["tables"]] == [{"a": "3", "b": "2"}]


def test_trend_days_use_the_local_day_as_written(spark):
    from shotlake.operators.clubs import trend_days

    shots = spark.createDataFrame([("s1", "2024-10-03T23:30:00-04:00"), ("s2", "2025-02-13T10:00:00.5-05:00"),
                                   ("s3", None)], "stroke_id string, stroke_time string")
    rows = {r["stroke_id"]: (r["day"], r["day_index"]) for r in trend_days(shots).collect()}
    assert rows == {"s1": (date(2024, 10, 3), 0), "s2": (date(2025, 2, 13), 1), "s3": (None, None)}


def test_bin_rule_has_no_upper_bound():
    from shotlake.operators.distributions import bin_layout

    assert bin_layout(8, 30.0, 46.0, 34.5, 41.5) == (30.0, 46.0, 4)
    assert bin_layout(1_000_000, 0.0, 1e6, 1.0, 1.0 + 1e-6)[2] > 10_000_000


def test_current_regular_documents_replace_earlier_rows(spark):
    from shotlake.plans.reports import replace_rows
    from shotlake.sources.reports import current_documents

    earlier = spark.createDataFrame(
        [("r1", 0, 0, "old1"), ("r1", 0, 1, "old2"), ("r2", 0, 0, "keep2"), ("r3", 0, 0, "keep3")],
        "report_id string, group_pos bigint, stroke_pos bigint, stroke_id string")
    regular = {"StrokeGroups": [{"Date": "2025-01-01", "Strokes": [{"Id": "new1", "Measurement": {"Carry": 150}}]}]}
    combine = {"CombineScore": 70, "StrokeGroups": [{"Target": "60", "Strokes": [{"Id": "c1"}]}]}
    landed = spark.createDataFrame(
        [("r1.json", "r1", "regular", None, json.dumps(regular)), ("r3.json", "r3", "combine", None, json.dumps(combine))],
        "landed_file string, report_id string, requested_kind string, landed_at timestamp, payload string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = replace_rows(earlier, current_documents(landed))
        plan = out._jdf.queryExecution().executedPlan().toString()
        got = sorted((r["report_id"], r["stroke_id"]) for r in out.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == [("r1", "new1"), ("r2", "keep2"), ("r3", "keep3")]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
