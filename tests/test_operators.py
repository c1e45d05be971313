"""Operators on small rows built here, checked against brute-force Python versions.

Rows include the awkward cases: NULL keys, NULL and NaN values, exact
repeats, ties, one key holding most rows, and constant groups.
"""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shotlake.operators import dedup
from shotlake.operators.distributions import histogram, kernel_density
from shotlake.operators.quantiles import approx_quantiles, box_stats, exact_quantiles
from shotlake.operators.clubs import shot_sequence
from shotlake.operators.union import union_evolving

SHOT_SCHEMA = ("report_id string, group_pos bigint, stroke_pos bigint, group_date string, stroke_id string, "
               "player_name string, "
               "stroke_time string, imported_at timestamp, measurement map<string,double>")


def _shot(report, gpos, spos, gdate, sid, time=None, carry=1.0, imported=None):
    from datetime import datetime
    return (report, gpos, spos, gdate, sid, "p", time, imported or datetime(2025, 1, 1), {"Carry": carry})


@pytest.fixture(scope="module")
def shot_rows(spark):
    rows = [
        _shot("r1", 0, 0, "2025-01-02", "a", carry=1.0),
        _shot("r2", 0, 0, "2025-01-03", "a", carry=2.0),          # later session wins
        _shot("r3", 0, 0, None, "a", carry=3.0),                  # NULL date ranks last
        _shot("r1", 0, 1, "2025-01-02", "b", carry=4.0),
        _shot("r0", 1, 0, "2025-01-02", "b", carry=5.0),          # same date: smaller report id wins
        _shot("r1", 0, 2, "2025-13-45", "c", carry=6.0),          # impossible date is like NULL
        _shot("r2", 0, 2, "n/a", "c", carry=7.0),
        _shot("r1", 0, 3, "2025-01-02", None, carry=8.0),         # NULL ids are all kept,
        _shot("r1", 0, 3, "2025-01-02", None, carry=8.0),         # repeats included
        _shot("r4", 0, 0, "2025-01-05T10:00:00Z", "d", carry=9.0),
        _shot("r4", 0, 0, "2025-01-05T10:00:00Z", "d", carry=9.0),  # exact repeat counts once
    ]
    # One hot stroke id holding most rows.
    rows += [_shot(f"h{i:03d}", 0, 0, f"2024-{1 + i % 12:02d}-01", "hot", carry=float(i)) for i in range(200)]
    return spark.createDataFrame(rows, SHOT_SCHEMA)


def _kept(df):
    return sorted((r["stroke_id"] or "", r["report_id"], r["measurement"]["Carry"]) for r in df.collect())


def test_merge_keeps_latest_per_stroke(shot_rows):
    got = _kept(dedup.merge_shots(shot_rows))
    hot = max(range(200), key=lambda i: (1 + i % 12, -i))  # latest month, then smallest report id
    assert got == sorted([("", "r1", 8.0), ("", "r1", 8.0), ("a", "r2", 2.0), ("b", "r0", 5.0),
                          ("c", "r1", 6.0), ("d", "r4", 9.0), ("hot", f"h{hot:03d}", float(hot))])


def test_merge_laws(spark, shot_rows):
    once = dedup.merge_shots(shot_rows)
    assert _kept(dedup.merge_shots(once)) == _kept(once), "idempotent"
    shuffled = shot_rows.repartition(7, F.rand(3)).orderBy(F.rand(5))
    assert _kept(dedup.merge_shots(shuffled)) == _kept(once), "independent of order and partitioning"
    n_ids = shot_rows.filter("stroke_id IS NOT NULL").select("stroke_id").distinct().count()
    n_null = shot_rows.filter("stroke_id IS NULL").count()
    assert once.count() == n_ids + n_null


def test_audit_ranks_every_copy(shot_rows):
    audit = dedup.audit_duplicate_shots(shot_rows)
    by_id = {}
    for r in audit.collect():
        by_id.setdefault(r["stroke_id"], []).append(r)
    assert set(by_id) == {"a", "b", "c", "d", "hot"}
    for sid, copies in by_id.items():
        assert sorted(r["rank"] for r in copies) == list(range(1, len(copies) + 1))
        assert all(r["copies"] == len(copies) for r in copies)
        assert [r["action"] for r in copies if r["rank"] == 1] == ["KEEPING"]
    assert [r["report_id"] for r in sorted(by_id["a"], key=lambda r: r["rank"])] == ["r2", "r1", "r3"]


def test_merge_counts(shot_rows):
    row = dedup.merge_counts(shot_rows).first()
    assert row["rows_before"] == 211
    assert row["rows_after"] == 7
    assert row["rows_removed"] == 204
    assert row["duplicated_keys"] == 5
    assert row["reports"] == 205


def test_keep_largest_groups_treats_null_as_a_key(spark):
    groups = spark.createDataFrame([
        ("r1", 0, "2025-01-01", None, "p", 3), ("r2", 0, "2025-01-01", None, "p", 5),
        ("r3", 0, "2025-01-01", "7i", "p", 5), ("r0", 1, "2025-01-01", "7i", "p", 5),
        ("r4", 0, None, None, None, 0)],
        "report_id string, group_pos bigint, date string, club string, player_name string, num_strokes bigint")
    kept = dedup.keep_largest_groups(groups, ["date", "club", "player_name"]).collect()
    assert sorted((r["report_id"], r["group_pos"]) for r in kept) == [("r0", 1), ("r2", 0), ("r4", 0)]


def _brute_quantile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    f, c = math.floor(pos), math.ceil(pos)
    return v[f] + (v[c] - v[f]) * (pos - f)


@pytest.fixture(scope="module")
def grouped_values(spark):
    rnd = random.Random(7)
    rows = [("big", float(rnd.randint(0, 50))) for _ in range(400)]      # many ties
    rows += [("wide", rnd.uniform(-1e6, 1e6)) for _ in range(150)]
    rows += [("const", 2.5)] * 30
    rows += [("one", 4.0), (None, 1.0), (None, 3.0), ("nan", float("nan")), ("nan", None), ("nan", 8.0)]
    return spark.createDataFrame(rows, "g string, v double")


def _values_by_group(rows):
    out = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            out.setdefault(g, []).append(v)
    return out


@pytest.mark.parametrize("exact_limit", [200_000, 7])
def test_exact_quantiles_match_sorting(grouped_values, exact_limit):
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = exact_quantiles(grouped_values, ["g"], "v", probs, buckets=4, exact_limit=exact_limit).collect()
    expected = _values_by_group([(r["g"], r["v"]) for r in grouped_values.collect()])
    assert {r["g"] for r in got} == set(expected)
    for r in got:
        vals = expected[r["g"]]
        assert r["n"] == len(vals)
        for i, p in enumerate(probs):
            assert r[f"q{i}"] == pytest.approx(_brute_quantile(vals, p), rel=1e-12, abs=1e-9)


def _brute_box(vals):
    q1, med, q3 = (_brute_quantile(vals, p) for p in (0.25, 0.5, 0.75))
    lf, uf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lf <= v <= uf]
    return {"n": len(vals), "q1": q1, "median": med, "q3": q3,
            "whisker_low": min(inside),
            "whisker_high": max(inside),
            "n_outliers": sum(1 for v in vals if v < lf or v > uf)}


@pytest.mark.parametrize("exact_limit", [200_000, 5])
def test_box_stats_match_brute_force(spark, grouped_values, exact_limit):
    with_outliers = grouped_values.unionByName(spark.createDataFrame(
        [("big", 1000.0), ("big", -900.0), ("const", 99.0)], "g string, v double"))
    got = box_stats(with_outliers, ["g"], "v", exact_limit=exact_limit, buckets=3).collect()
    expected = _values_by_group([(r["g"], r["v"]) for r in with_outliers.collect()])
    assert len(got) == len(expected)
    for r in got:
        want = _brute_box(expected[r["g"]])
        for k, v in want.items():
            assert r[k] == pytest.approx(v, rel=1e-12, abs=1e-9), (r["g"], k)


def test_approx_quantiles_stay_within_rank_error(grouped_values):
    got = {r["g"]: r for r in approx_quantiles(grouped_values, ["g"], "v", [0.5], accuracy=1000).collect()}
    vals = sorted(_values_by_group([(r["g"], r["v"]) for r in grouped_values.collect()])["wide"])
    rank = vals.index(got["wide"]["q0"])
    assert abs(rank - 0.5 * (len(vals) - 1)) <= len(vals) / 1000 + 1
    assert got["wide"]["n"] == len(vals)


def test_histogram_matches_numpy(spark):
    rnd = random.Random(11)
    vals = [rnd.gauss(40, 6) for _ in range(500)] + [55.0, 55.0, 21.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,), (float("nan"),)], "x double")
    got = sorted(histogram(df, "x").collect(), key=lambda r: r["bin"])
    counts, edges = np.histogram(np.array(vals), bins="auto")
    assert [r["count"] for r in got] == counts.tolist()
    assert [r["low"] for r in got] == pytest.approx(edges[:-1].tolist())
    assert got[-1]["high"] == pytest.approx(edges[-1])
    assert got[0]["mean"] == pytest.approx(np.mean(vals))


def test_histogram_of_constant_and_empty(spark):
    const = spark.createDataFrame([(3.0,)] * 4, "x double")
    rows = histogram(const, "x").collect()
    assert [(r["low"], r["high"], r["count"]) for r in rows] == [(2.5, 3.5, 4)]
    assert histogram(spark.createDataFrame([(None,)], "x double"), "x").count() == 0


def test_kernel_density_matches_direct_sum(spark):
    rnd = random.Random(5)
    base = [round(rnd.gauss(90, 8), 1) for _ in range(300)]
    vals = np.array(base + base[:60])          # values repeat, as measured values do
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = sorted(kernel_density(df, "x").collect(), key=lambda r: r["point"])
    grid = np.linspace(vals.min(), vals.max(), 200)
    h = vals.std(ddof=1) * len(vals) ** (-0.2)
    dens = np.exp(-0.5 * ((grid[:, None] - vals[None, :]) / h) ** 2).sum(axis=1) / (h * math.sqrt(2 * math.pi))
    _, edges = np.histogram(vals, bins="auto")
    width = edges[1] - edges[0]
    assert len(got) == 200
    assert [r["x"] for r in got] == pytest.approx(grid.tolist())
    assert [r["density"] for r in got] == pytest.approx((dens * width).tolist(), rel=1e-9)


def test_shot_sequence_numbers_in_raw_time_order(spark):
    rows = [("r1", 0, i, f"s{i}", t) for i, t in enumerate(
        ["2025-01-02T10:00:00Z", None, "2025-01-02T09:59:59.5-05:00", "n/a", "", "2025-01-02T10:00:00Z",
         "Ärger", "2025-01-01"])]
    rows += [("r2", 0, i, None, "2024-06-01T00:00:00Z") for i in range(40)]
    df = spark.createDataFrame(rows, "report_id string, group_pos bigint, stroke_pos bigint, stroke_id string, "
                                     "stroke_time string")
    got = sorted(shot_sequence(df, partitions=5).collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in got] == list(range(len(rows)))

    def key(r):
        return (r[4] is None, r[4] or "", r[3] is None, r[3] or "", r[0], r[1], r[2])
    expected = sorted(rows, key=key)
    assert [(r["report_id"], r["stroke_pos"]) for r in got] == [(r[0], r[2]) for r in expected]


def test_union_by_name_keeps_every_column(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, a string")
    b = spark.createDataFrame([(2, 2.5)], "id bigint, b double")
    rows = sorted(union_evolving([a, b]).collect(), key=lambda r: r["id"])
    assert [r.asDict() for r in rows] == [{"id": 1, "a": "x", "b": None}, {"id": 2, "a": None, "b": 2.5}]


def test_dates_parse_without_failing(spark):
    from shotlake.functions.metrics import parse_date, parse_local_time
    df = spark.createDataFrame([("2025-03-01",), ("2025-03-01T10:11:12.5-05:00",), ("n/a",), ("",),
                                ("2025-02-30",), (None,)], "t string")
    got = df.select(parse_date("t").alias("d"), parse_local_time("t").cast("string").alias("ts")).collect()
    assert [r["d"] for r in got] == [date(2025, 3, 1), date(2025, 3, 1), None, None, None, None]
    assert [r["ts"] for r in got] == [None, "2025-03-01 10:11:12.5", None, None, None, None]


def test_selection_of_a_hot_group_meets_its_group_table_by_broadcast(spark):
    from shotlake.operators.quantiles import select_ranks

    rnd = random.Random(11)
    # One hot group of 3000 values and a small one, ranked with a per-task limit of 100.
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(3000)] + [("cold", float(i)) for i in range(7)]
    values = spark.createDataFrame(rows, "g string, _v double")
    stats = values.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    ranks = F.array(F.lit(0).cast("bigint"), (F.col("n") - 1).cast("bigint"), F.floor(F.col("n") / 2).cast("bigint"))
    targets = stats.select("g", "n", "lo", "hi", F.explode(ranks).alias("rank"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        picked = select_ranks(values, ["g"], targets, buckets=8, exact_limit=100)
        plan = picked._jdf.queryExecution().executedPlan().toString()
        got = sorted((r["g"], r["rank"], r["value"]) for r in picked.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    expected = []
    for g in ("cold", "hot"):
        vals = sorted(v for k, v in rows if k == g)
        expected += [(g, r, vals[r]) for r in sorted({0, len(vals) - 1, len(vals) // 2})]
    assert got == sorted(expected)


@pytest.mark.parametrize("odd", [[math.inf, math.inf, -math.inf], [1.7e308, -1.7e308], [5e-324, 1e-323]])
def test_large_groups_with_extreme_values_end_like_small_ones(spark, odd):
    values = spark.createDataFrame([("g", float(v)) for v in [*range(40), *odd]], "g string, v double")
    small, large = (exact_quantiles(values, ["g"], "v", [0.0, 0.1, 0.5, 1.0], buckets=4, exact_limit=n).first() for n in (1000, 5))
    assert str(small) == str(large)
    small, large = (box_stats(values, ["g"], "v", exact_limit=n, buckets=4).first() for n in (1000, 5))
    assert str(small) == str(large)


def test_whiskers_are_values_of_the_group(spark):
    values = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 100.0)], "v double")
    row = box_stats(values, [], "v").first()
    # Quartiles 1.75 and 27.25: 100 lies beyond the upper fence, and 3 inside the box is the whisker.
    assert (row["q1"], row["q3"], row["whisker_low"], row["whisker_high"], row["n_outliers"]) == (1.75, 27.25, 1.0, 3.0, 1)


def test_copies_that_differ_only_in_metrics_merge_alike_in_any_order(spark):
    rows = [_shot("r", 0, 0, "2025-01-02", "a", carry=c) for c in (3.0, 1.0, 2.0)]
    kept = {dedup.merge_shots(spark.createDataFrame(part, SHOT_SCHEMA).coalesce(1)).first()["measurement"]["Carry"]
            for part in (rows, rows[::-1], [rows[1], rows[0], rows[2]])}
    assert len(kept) == 1
    slim = dedup.merge_shots(spark.createDataFrame(rows, SHOT_SCHEMA), metrics=["Carry"]).first()
    assert slim["measurement"]["Carry"] in kept


def test_a_stroke_in_very_many_reports_is_paired_in_blocks(spark):
    from shotlake.operators.overlap import report_overlap

    rng = random.Random(3)
    held = {f"r{i}": {"hot"} | {f"s{rng.randrange(12)}" for _ in range(rng.randrange(4))} for i in range(40)}
    held |= {"alone": {"own"}, "null": {None}}
    rows = [(r, s) for r, strokes in held.items() for s in strokes for _ in range(2)]
    want = {(a, b): (len(held[a] & held[b]), len(held[a]), len(held[b]))
            for a in held for b in held if a < b and held[a] & held[b] - {None}}
    found = report_overlap(spark.createDataFrame(rows, "report_id string, stroke_id string"), block=7)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == want
    assert found.count() == len(want)


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_spread_join_splits_a_crowded_key(spark, how):
    from shotlake.operators.joins import spread_join

    rows = spark.range(2000).selectExpr("id", "if(id % 4 = 0, id, null) k")
    keyed = rows.groupBy("k").count()
    out = spread_join(rows, keyed, ["k"], "count", how, crowded=100)
    assert sorted(r["id"] for r in out.collect()) == list(range(2000))
    assert out.columns == (["id", "k", "count"] if how == "inner" else ["id", "k"])
