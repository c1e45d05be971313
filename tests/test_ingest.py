"""Batch and streaming import on documents built here (players, ids and values are made up)."""

import json
import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shotlake.plans.ingest import ImportStore, import_batch

T0 = datetime(2025, 5, 1, 12, 0, 0)


def _report(rid, date, strokes, kind=None):
    doc = {"Id": rid, "Date": date, "StrokeGroups": [{
        "Date": date, "Club": "7Iron", "Player": {"Name": "Ana Test", "Hcp": 12.5},
        "Strokes": [{"Id": sid, "Time": f"{date}T10:00:0{i}Z", "Club": "7Iron",
                     "Measurement": {"BallSpeed": speed, "Carry": "150"}} for i, (sid, speed) in enumerate(strokes)]}]}
    if kind:
        doc["Kind"] = kind
    return json.dumps(doc)


def _landings():
    # r1 lands, then a revision with one stroke fewer; r2 repeats stroke s2 a day later;
    # one landing is an error page.
    return [
        ("r1-a.json", "r1", "regular", T0, _report("r1", "2025-04-01", [("s1", 50.0), ("s2", 51.0), ("s3", 52.0)])),
        ("r2-a.json", "r2", "regular", T0 + timedelta(hours=1), _report("r2", "2025-04-02", [("s2", 55.0)])),
        ("bad.json", "r3", "regular", T0 + timedelta(hours=2), "<html>error</html>"),
        ("r1-b.json", "r1", "regular", T0 + timedelta(days=20), _report("r1", "2025-04-01", [("s1", 49.0), ("s2", 50.5)])),
    ]


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _state(store, as_of=None):
    t = store.tables(as_of=as_of)
    return {
        "archive": _rows(t["archive"], "report_id", "landed_file"),
        "shot_rows": _rows(t["shot_rows"], "report_id", "stroke_id", F.col("measurement")["BallSpeed"]),
        "group_rows": _rows(t["group_rows"], "report_id", "group_pos", "num_strokes"),
        "merged_shots": _rows(t["merged_shots"], "stroke_id", "report_id"),
        "rejects": _rows(t["rejects"], "landed_file"),
    }


def test_import_records_every_outcome(spark, data_root):
    import os

    from shotlake.plans import links
    from shotlake.plans.ingest import ImportStore, import_batch
    from shotlake.session import run_folder
    from shotlake.sources.tables import read_table

    folder = os.path.join(data_root, "sf0.001")
    store = ImportStore(spark, run_folder(spark, "import_store"))
    import_batch(store, read_table(spark, folder, "report_payloads"), version=1,
                 ledger_lines=read_table(spark, folder, "ledger_lines"), redirects=read_table(spark, folder, "redirects"))
    want = {r["url"]: r["status"] for r in links.import_outcomes(spark, folder).collect()}
    got = {r["url"]: r["status"] for r in store.ledger().collect() if r["url"] in want}
    assert got == want
