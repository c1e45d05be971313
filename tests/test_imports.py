"""Imports against a plain-Python import of the same tables: states, merged tables, counts, mails and exports."""

import csv
import glob
import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shotlake.operators import dedup
from tests.test_reports import _date, _groups, _is_combine, _object, _strokes, _text

FOLDERS = ["sf0.001", "odd"]
PLACE = ["report_id", "group_pos", "stroke_pos", "stroke_id"]


def table(folder, name):
    return list(pd.read_parquet(os.path.join(folder, f"{name}.parquet")).itertuples(index=False))


def plain_documents(landings):
    """The current document of each report with its landing."""
    best = {}
    for row in landings:
        doc = _object(row.payload)
        if doc is not None and (row.report_id not in best or (row.landed_at, row.landed_file) > best[row.report_id][0]):
            best[row.report_id] = ((row.landed_at, row.landed_file), doc, row)
    return {report: (doc, row) for report, (_, doc, row) in best.items()}


def plain_strokes(docs, combine):
    for report, (doc, row) in docs.items():
        if _is_combine(doc) == combine:
            for gi, g in enumerate(_groups(doc)):
                for si, s in enumerate(_strokes(g)):
                    yield (report, gi, si, _text(s.get("Id")) if isinstance(s, dict) else None,
                           _text(g.get("Date")), row.landed_at)


def plain_groups(docs, combine, key):
    out = []
    for report, (doc, _) in docs.items():
        if _is_combine(doc) == combine:
            for gi, g in enumerate(_groups(doc)):
                g = g if isinstance(g, dict) else {}
                of = lambda d: d.get("Player") if isinstance(d.get("Player"), dict) else {}
                name, date = _text(of(g).get("Name")), _text(g.get("Date"))
                if combine:
                    time = _text(doc.get("Time"))
                    name, date = name or _text(of(doc).get("Name")), date or (time.split("T")[0] if time is not None else None)
                out.append(((date, _text(g.get(key)), name), -len(_strokes(g)), report, gi))
    return out


def first_of_each(rows, key, order):
    best = {}
    for row in rows:
        if key(row) not in best or order(row) < order(best[key(row)]):
            best[key(row)] = row
    return list(best.values())


def plain_merge(strokes):
    def order(s):
        day = _date(s[4])
        return (day is None, -day.toordinal() if day else 0, *s[:3], -s[5].timestamp())
    return [s for s in strokes if s[3] is None] + first_of_each([s for s in strokes if s[3] is not None], lambda s: s[3], order)


def plain_rows(folder, docs, earlier=True):
    old = [(r.report_id, r.group_pos, r.stroke_pos, r.stroke_id, r.group_date, r.imported_at)
           for r in table(folder, "shot_rows") if r.report_id not in docs] if earlier else []
    return old + list(plain_strokes(docs, False))


def places(rows):
    return Counter(tuple(r)[:4] for r in rows)


@pytest.fixture(scope="module", params=FOLDERS)
def whole_import(request, data_root):
    """Rows read and kept of the four tables by a plain import of both payload tables."""
    folder = os.path.join(data_root, request.param)
    docs = plain_documents(table(folder, "report_payloads") + table(folder, "combine_payloads"))
    tables = {}
    for name, rows in (("combined_shot_data", plain_rows(folder, docs)), ("combine_combined_shot_data", list(plain_strokes(docs, True)))):
        tables[name] = ([(r[0], r[3]) for r in rows], [(r[0], r[3]) for r in plain_merge(rows)])
    for name, combine, key in (("combined_shot_groups", False, "Club"), ("combine_combined_shot_groups", True, "Target")):
        rows = plain_groups(docs, combine, key)
        tables[name] = ([(r[2], r[0]) for r in rows], [(r[2], r[0]) for r in first_of_each(rows, lambda r: r[0], lambda r: r[1:])])
    return folder, docs, tables


def test_exported_tables_have_a_header_and_a_column_per_metric(spark, tmp_path):
    from shotlake.sources.tables import export_csv

    # Made up for the test: texts that break careless CSV files, and keys that differ in case.
    rows = [("a,\"b\"\nc", {"Carry": 1.5, "carry": 2.0}), (" 007 ", {}), (None, None), ("", {"Side": -0.1})]
    export_csv(spark.createDataFrame(rows, "club string, measurement map<string,double>").coalesce(1), str(tmp_path / "out"))
    [path] = glob.glob(str(tmp_path / "out" / "*.csv"))
    with open(path, newline="") as f:
        found = list(csv.reader(f))
    assert found[0] == ["club", "measurement_Carry", "measurement_Side", "measurement_carry"]
    assert sorted(found[1:]) == sorted([['a,"b"\nc', "1.5", "", "2.0"], [" 007 ", "", "", ""], ["", "", "", ""], ["", "", "-0.1", ""]])
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_states_compare_each_row_once_and_equal_merges_of_their_own(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "shot_rows.parquet"))
    # Copies of every shot that come and go in different batches, some of them together.
    rows = rows.withColumn("_copy", F.explode(F.array(*map(F.lit, range(3))))).withColumn("report_id", F.concat("report_id", F.col("_copy").cast("string")))
    start = F.pmod(F.xxhash64("report_id"), F.lit(3)) + 1
    rows = rows.withColumn("_start", start).withColumn("_end", start + F.pmod(F.xxhash64("report_id", "_copy"), F.lit(3))).drop("_copy")
    found = dedup.merge_shots_by_batch(rows, "_start", "_end")
    got = Counter((r.batch, *(r[c] for c in PLACE)) for r in found.select("batch", *PLACE).collect())
    for batch in range(1, 6):
        alone = dedup.merge_shots(rows.filter(F.lit(batch).between(F.col("_start"), F.col("_end"))).drop("_start", "_end"))
        assert {k[1:]: n for k, n in got.items() if k[0] == batch} == Counter(tuple(r) for r in alone.select(*PLACE).collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Rows multiply by batch only after they were compared.
    assert plan.index("explode(filter(sequence(") < plan.index("Window ")
