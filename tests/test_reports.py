"""Report jobs checked against a plain-Python reading of the same landed documents.

The Python side parses every payload with ``json``, picks the current
document per report id, classifies and flattens it, and derives target
distances, score medians, spread dates and common targets by the rules
the jobs document. Both sides read the same Parquet table.
"""

import json
import math
import os
import statistics
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest

from shotlake.plans import reports

FOLDERS = ["sf0.01", "odd"]


def _object(text):
    try:
        doc = json.loads(text)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) and doc else None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _groups(doc):
    g = doc.get("StrokeGroups")
    return g if isinstance(g, list) else []


def _strokes(group):
    s = group.get("Strokes") if isinstance(group, dict) else None
    return s if isinstance(s, list) else []


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _is_combine(doc):
    if "CombineScore" in doc or doc.get("Kind") == "combineTestReport":
        return True
    for g in _groups(doc):
        if not isinstance(g, dict):
            continue
        t, name = g.get("Target"), g.get("Name")
        if isinstance(t, str) and t.isascii() and t.isdigit():
            return True
        if isinstance(name, str) and "yards" in name.lower():
            return True
    return False


def current_documents(folder):
    p = pd.read_parquet(os.path.join(folder, "report_payloads.parquet"))
    best = {}
    for row in p.itertuples(index=False):
        doc = _object(row.payload)
        if doc is None:
            continue
        key = (row.landed_at, row.landed_file)
        if row.report_id not in best or key > best[row.report_id][0]:
            best[row.report_id] = (key, doc)
    return {rid: doc for rid, (_, doc) in best.items()}


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, current_documents(folder)


def _numbers(bag):
    if not isinstance(bag, dict):
        return {}
    return {k: float(v) for k, v in bag.items() if _is_number(v)}


def test_flatten_shots(spark, case):
    folder, docs = case
    want = set()
    for rid, doc in docs.items():
        if _is_combine(doc):
            continue
        for gi, g in enumerate(_groups(doc)):
            for si, s in enumerate(_strokes(g)):
                s = s if isinstance(s, dict) else {}
                m = tuple(sorted(_numbers(s.get("Measurement")).items()))
                want.add((rid, gi, si, _text(s.get("Id")), m))
    got = reports.flatten_shots(spark, folder).collect()
    got_set = {(r["report_id"], r["group_pos"], r["stroke_pos"], r["stroke_id"],
                tuple(sorted(r["measurement"].items()))) for r in got}
    assert len(got) == len(want)
    assert got_set == want


def test_flatten_groups(spark, case):
    folder, docs = case
    want = set()
    for rid, doc in docs.items():
        if _is_combine(doc):
            continue
        for gi, g in enumerate(_groups(doc)):
            g = g if isinstance(g, dict) else {}
            player = g.get("Player") if isinstance(g.get("Player"), dict) else {}
            want.add((rid, gi, len(_strokes(g)), _text(g.get("Date")), _text(g.get("Club")),
                      _text(player.get("Name"))))
    got = {(r["report_id"], r["group_pos"], r["num_strokes"], r["date"], r["club"], r["player_name"])
           for r in reports.flatten_groups(spark, folder).collect()}
    assert got == want


def _target_distance(ltt, target):
    if _is_number(ltt):
        return str(int(Decimal(repr(float(ltt))).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)))
    t = target if isinstance(target, str) else None
    if t is not None and (t == "D" or "Driver" in t):
        return "Driver"
    if t is not None:
        parts = t.split(";")
        if len(parts) == 2 and parts[1].isascii() and parts[1].isdigit():
            return str(int(parts[1]))
    return None


def _combine_strokes(docs):
    out = []
    for rid, doc in docs.items():
        if not _is_combine(doc):
            continue
        for gi, g in enumerate(_groups(doc)):
            gd = g if isinstance(g, dict) else {}
            for si, s in enumerate(_strokes(g)):
                s = s if isinstance(s, dict) else {}
                m = s.get("Measurement") if isinstance(s.get("Measurement"), dict) else {}
                out.append({"report_id": rid, "group_pos": gi, "stroke_pos": si, "stroke_id": _text(s.get("Id")),
                            "group_date": _text(gd.get("Date")),
                            "target_distance": _target_distance(m.get("LengthToTarget"), gd.get("Target")),
                            "score": float(m["Score"]) if _is_number(m.get("Score")) else None})
    return out


def test_target_distance(spark, case):
    folder, docs = case
    want = {(s["report_id"], s["group_pos"], s["stroke_pos"], s["target_distance"]) for s in _combine_strokes(docs)}
    got = {(r["report_id"], r["group_pos"], r["stroke_pos"], r["target_distance"])
           for r in reports.target_distance(spark, folder).collect()}
    assert got == want


def _date(text):
    if not isinstance(text, str) or len(text) < 10:
        return None
    head = text[:10]
    if len(text) > 10 and text[10] not in "T ":
        return None
    try:
        return date.fromisoformat(head)
    except ValueError:
        return None


def _merged_combine(strokes):
    best, kept = {}, []
    for s in strokes:
        if s["stroke_id"] is None:
            kept.append(s)
            continue
        d = _date(s["group_date"])
        key = (d is None, -(d.toordinal() if d else 0), s["report_id"], s["group_pos"], s["stroke_pos"])
        if s["stroke_id"] not in best or key < best[s["stroke_id"]][0]:
            best[s["stroke_id"]] = (key, s)
    return kept + [s for _, s in best.values()]


def expected_medians(docs):
    cells = {}
    for s in _merged_combine(_combine_strokes(docs)):
        d = _date(s["group_date"])
        if d is None or s["target_distance"] is None or s["score"] is None or math.isnan(s["score"]):
            continue
        cells.setdefault((d, s["target_distance"]), []).append(s["score"])
    return {k: (statistics.median(v), len(v)) for k, v in cells.items()}


def test_score_medians(spark, case):
    folder, docs = case
    want = expected_medians(docs)
    got = {(r["session_date"], r["target"]): (r["median_score"], r["shots"])
           for r in reports.score_medians(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (med, n) in want.items():
        assert got[k][1] == n
        assert got[k][0] == pytest.approx(med)


def test_thin_dates(spark, case):
    folder, docs = case
    dates = sorted({d for d, _ in expected_medians(docs)})
    n = len(dates)
    keep = sorted({(i * (n - 1)) // 7 for i in range(8)}) if n > 8 else list(range(n))
    got = sorted((r["position"], r["session_date"]) for r in reports.thin_dates(spark, folder).collect())
    assert got == [(p, dates[p]) for p in keep]


def test_common_targets(spark, case):
    folder, docs = case
    per = {}
    for d, t in expected_medians(docs):
        per.setdefault(t, set()).add(d)
    total = len({d for d, _ in expected_medians(docs)})
    q = {t: len(ds) for t, ds in per.items() if len(ds) >= 0.4 * total}
    if len(q) <= 9:
        keep = set(q)
    elif "Driver" in q:
        keep = set(sorted((t for t in q if t.isdigit()), key=int)[:8]) | {"Driver"}
    else:
        keep = set(sorted(q, key=lambda t: (-q[t], int(t) if t.isdigit() else math.inf, t))[:9])
    got = {r["target"]: r["dates"] for r in reports.common_targets(spark, folder).collect()}
    assert got == {t: q[t] for t in keep}


def test_score_heatmap_covers_every_cell(spark, case):
    folder, docs = case
    want = expected_medians(docs)
    dates = {d for d, _ in want}
    targets = {t for _, t in want}
    got = reports.score_heatmap(spark, folder).collect()
    assert len(got) == len(dates) * len(targets)
    for r in got:
        cell = want.get((r["session_date"], r["target"]))
        assert r["median_score"] == (pytest.approx(cell[0]) if cell else None)
        assert r["date_label"] == r["session_date"].strftime("%m/%d/%y")


def test_combine_header(spark, case):
    folder, docs = case
    want = {}
    for rid, doc in docs.items():
        if not _is_combine(doc):
            continue
        tr = doc.get("TestResult") if isinstance(doc.get("TestResult"), dict) else {}
        st = tr.get("Statistics") if isinstance(tr.get("Statistics"), dict) else {}
        avg = st.get("AvgScore")
        cs = doc.get("CombineScore")
        score = float(avg) if _is_number(avg) and avg != 0 else (float(cs) if _is_number(cs) else None)
        t = doc.get("Time")
        want[rid] = (score, t.split("T")[0] if isinstance(t, str) else None)
    got = {r["report_id"]: (r["combine_score"], r["combine_date"])
           for r in reports.combine_header(spark, folder).collect()}
    assert got == want


def test_only_whole_json_objects_are_accepted(spark):
    from datetime import datetime

    from shotlake.sources.reports import latest_payloads, with_acceptance

    # Made up for the test: one good document and later, damaged landings of the same report.
    texts = ['{"Id": "a"}', '{"Id": "b"} xyz', '{"Id": "b"}{"Id": "c"}', '{"Id": "b"},{"Id": "c"}', "{}", "[1]", "", None, " {\n} ", "null"]
    rows = [(f"f{i}", "r", "regular", datetime(2025, 1, 1 + i), text) for i, text in enumerate(texts)]
    payloads = spark.createDataFrame(rows, "landed_file string, report_id string, requested_kind string, landed_at timestamp, payload string")
    accepted = {r["landed_file"] for r in with_acceptance(payloads).collect() if r["accepted"]}
    assert accepted == {"f0"}
    assert [r["payload"] for r in latest_payloads(payloads).collect()] == ['{"Id": "a"}']


def test_combine_audits_remove_what_the_merges_drop(spark, data_root):
    from shotlake.operators import combine, flatten
    from shotlake.plans import reports

    folder = os.path.join(data_root, "sf0.001")
    docs = reports._combine_payloads(spark, folder)
    place = ["report_id", "group_pos", "stroke_pos"]
    for rows, merge, audit, columns in (
            (flatten.flatten_combine_shots(docs), combine.merge_combine_shots, reports.audit_duplicate_combine_shots, place),
            (flatten.flatten_combine_groups(docs), combine.merge_combine_groups, reports.audit_duplicate_combine_groups, place[:2])):
        kept = merge(rows).select(*columns)
        found = audit(spark, folder)
        dropped = {tuple(r) for r in rows.select(*columns).subtract(kept).collect()}
        assert dropped and {tuple(r) for r in found.filter("action = 'REMOVING'").select(*columns).collect()} == dropped
        assert found.filter("rank > copies or (rank = 1) <> (action = 'KEEPING')").count() == 0


def test_a_combine_document_replaces_earlier_shot_rows_too(spark, data_root, tmp_path):
    from shotlake.sources.tables import read_table

    # Made up for the test: the documents of one regular and one Combine report that shot_rows already hold.
    folder = os.path.join(data_root, "sf0.001")
    rows = read_table(spark, folder, "shot_rows")
    ids = [r.report_id for r in rows.select("report_id").distinct().orderBy("report_id").limit(2).collect()]
    docs = [json.dumps({"Id": ids[0], "StrokeGroups": [{"Strokes": [{"Id": "new"}]}]}), json.dumps({"Id": ids[1], "CombineScore": 50})]
    landed = spark.createDataFrame(list(zip(ids, docs)), "report_id string, payload string").selectExpr(
        "report_id landed_file", "report_id", "'regular' requested_kind", "timestamp'2025-01-01' landed_at", "payload")
    rows.write.parquet(str(tmp_path / "shot_rows.parquet"))
    landed.write.parquet(str(tmp_path / "report_payloads.parquet"))
    held = {(r.report_id, r.stroke_id) for r in reports.union_evolving(spark, str(tmp_path)).collect() if r.report_id in ids}
    assert held == {(ids[0], "new")}
    kept = {r.report_id for r in reports.replace_report_rows(spark, str(tmp_path)).collect()}
    assert ids[1] in kept
