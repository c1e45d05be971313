"""Changes of the merged shots per month, against a plain-Python merge of every month's state."""

import os
from collections import Counter

import pandas as pd
import pytest

from shotlake.plans import changes
from shotlake.plans.ingest import VERSION
from tests.test_imports import plain_documents, plain_merge, table
from tests.test_reports import _groups, _is_combine, _numbers, _strokes, _text


def plain_shots(folder, docs):
    """Rows of the table before merging; the last three values are those that changes show besides the place and date."""
    bag = lambda m: frozenset((k, repr(float("nan") if v is None else float(v))) for k, v in dict(m).items())
    for r in table(folder, "shot_rows"):
        if r.report_id not in docs:
            yield r.report_id, r.group_pos, r.stroke_pos, r.stroke_id, r.group_date, r.imported_at, r.player_name, r.stroke_club, bag(r.measurement)
    for report, (doc, row) in docs.items():
        for gi, g in enumerate([] if _is_combine(doc) else _groups(doc)):
            player = g.get("Player") if isinstance(g, dict) else None
            for si, s in enumerate(_strokes(g)):
                s = s if isinstance(s, dict) else {}
                name = _text(player.get("Name")) if isinstance(player, dict) else None
                yield (report, gi, si, _text(s.get("Id")), _text(g.get("Date")), row.landed_at, name, _text(s.get("Club")),
                       bag(_numbers(s.get("Measurement"))))


def plain_state(folder, landings):
    return Counter(r[:5] + r[6:] for r in plain_merge(list(plain_shots(folder, plain_documents(landings)))))


def collected(df):
    bag = lambda m: frozenset((k, repr(float("nan") if v is None else v)) for k, v in m.items())
    return Counter((r[0], r.change, r.report_id, r.group_pos, r.stroke_pos, r.stroke_id, r.group_date, r.player_name, r.stroke_club,
                    bag(r.measurement)) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_changes_lead_from_each_month_to_the_next(spark, data_root, name):
    folder = os.path.join(data_root, name)
    landings = table(folder, "report_payloads")
    month = lambda r: f"{pd.Timestamp(r.landed_at):%Y-%m}"
    state, want = plain_state(folder, []), Counter()
    for m in sorted({month(r) for r in landings}):
        new = plain_state(folder, [r for r in landings if month(r) <= m])
        want.update({(m, "added", *row): n for row, n in (new - state).items()})
        want.update({(m, "removed", *row): n for row, n in (state - new).items()})
        state = new
    assert any(row[1] == "removed" for row in want)
    assert collected(changes.merged_shot_changes(spark, folder)) == want


def test_net_changes_count_equal_rows(spark):
    nan = float("nan")
    rows = [(1, 1, "a", {"x": 1.0, "y": nan}), (1, -1, "a", {"y": nan, "x": 1.0}), (1, 1, "b", None), (1, 1, "b", None),
            (1, -1, None, {}), (2, -1, "b", None)]
    signed = spark.createDataFrame(rows, f"{VERSION} bigint, _sign int, name string, m map<string,double>")
    out = Counter((r[VERSION], r.change, r.name) for r in changes.net_changes(signed, ["name", "m"]).collect())
    assert out == {(1, "added", "b"): 2, (1, "removed", None): 1, (2, "removed", "b"): 1}
