"""Practice between tests, and the ledger against what is stored."""

import os
from datetime import date

import pandas as pd
import pytest

from shotlake.operators import ledger as lg
from shotlake.operators.practice import practice_between_tests
from tests.test_imports import  table
from tests.test_reports import  _is_number

FOLDERS = ["sf0.01", "odd"]


def test_practice_belongs_to_the_next_test(spark):
    # Made up for the test.
    tests = [("Ada", "2024-03-10", 60.0), ("Ada", "2024-03-10", 70.0), ("Ada", "2024-03-20", None), ("Ada", "2024-04-01", 80.0),
             ("Ada", "n/a", 9.0), (None, "2024-03-11", 9.0), ("Bo", "2024-03-15", 50.0)]
    shots = ([("Ada", "2024-03-01")] * 3 + [("Ada", "2024-03-10T08:00:00")] + [("Ada", "2024-03-11")] * 2
             + [("Ada", "2024-05-01"), ("Ada", None), ("ada", "2024-03-12"), (None, "2024-03-12"), ("Cy", "2024-03-12")])
    out = practice_between_tests(spark.createDataFrame(tests, "player_name string, date string, combine_score double"),
                                 spark.createDataFrame(shots, "player_name string, group_date string"))
    first, second, third = date(2024, 3, 10), date(2024, 3, 20), date(2024, 4, 1)
    assert {tuple(r) for r in out.collect()} == {
        ("Ada", first, 65.0, None, None, 4, 2), ("Ada", second, None, first, None, 2, 1), ("Ada", third, 80.0, second, None, 0, 0),
        ("Bo", date(2024, 3, 15), 50.0, None, None, 0, 0)}


def plain_score(doc):
    at = doc
    for key in ("TestResult", "Statistics", "AvgScore"):
        at = at.get(key) if isinstance(at, dict) else None
    score = at if _is_number(at) and at != 0 else doc.get("CombineScore")
    return score if _is_number(score) else None


def test_every_finding_about_the_ledger(spark):
    link = "https://reports.example.test/?r="
    rows = [("gone", "Success"), ("gone", "Pending"), ("failed", "Error: API fetch failed"), ("new", "Pending"), ("wrong", "Success"),
            ("right", "Success (Combine)"), ("right", "Success"), ("plain", "Success"), ("plain", "Success"), ("odd", "success"), ("odd", None)]
    ledger = spark.createDataFrame([(f" {link}{r}\t", s) for r, s in rows] + [(f"{link}plain&x=1", "Pending"), ("url", "status"), (None, "Success")],
                                   "url string, status string")
    redirects = spark.createDataFrame([], "url string, final_url string, resolved_at timestamp")
    stored = spark.createDataFrame([("new", False), ("wrong", True), ("right", True), ("plain", False), ("odd", False), ("unlinked", True)],
                                   "report_id string, is_combine boolean")
    assert {tuple(r) for r in lg.reconcile(ledger, redirects, stored).collect()} == {
        ("gone", 1, None, "missing"), ("failed", 1, None, "consistent"), ("new", 1, False, "unrecorded"), ("wrong", 1, True, "wrong kind"),
        ("right", 1, True, "consistent"), ("plain", 2, False, "consistent"), ("odd", 1, False, "unrecorded"), ("unlinked", 0, True, "unrecorded")}
