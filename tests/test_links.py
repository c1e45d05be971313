"""Ledger and link handling on small rows built here.

All links, hosts, tokens and mail texts below are made up for the tests.
"""

import base64
import json

from pyspark.sql import functions as F

from shotlake.functions.urls import group_ids, harvest, report_id_of, token_destination
from shotlake.operators import ledger as lg


def _token(dest: str, pad: bool = False) -> str:
    raw = json.dumps({"p": json.dumps({"url": dest})}).encode()
    tok = base64.urlsafe_b64encode(raw).decode()
    return tok if pad else tok.rstrip("=")


def test_report_ids_follow_parameter_rules(spark):
    urls = [
        ("https://r.example.test/report?ReportId=abc&r=zzz",),
        ("https://r.example.test/report?r=%20&r=x%2By&ReportId=+",),   # blank values are skipped
        ("https://r.example.test/report?reportid=abc",),                # names are case-sensitive
        ("https://r.example.test/report#?r=hidden",),
        ("https://r.example.test/report?a=1&r=q+w#frag",),
        (None,),
    ]
    got = [r[0] for r in spark.createDataFrame(urls, "u string").select(report_id_of("u")).collect()]
    assert got == ["abc", "x+y", None, None, "q w", None]


def test_tracking_tokens_decode_with_or_without_padding(spark):
    dest = "https://r.example.test/report?r=42"
    urls = [(f"https://mail.example.test/t?p={_token(dest)}",), (f"https://mail.example.test/t?p={_token(dest, True)}",),
            ("https://mail.example.test/t?p=@@not-base64@@",), ("https://mail.example.test/t",)]
    got = [r[0] for r in spark.createDataFrame(urls, "u string").select(token_destination("u")).collect()]
    assert got == [dest, dest, None, None]


def test_group_ids_in_order(spark):
    urls = [("https://r.example.test/m?sgos%5B%5D=g1&sgos%5B%5D=&x=1&sgos%5B%5D=g%202&sgos[]=raw",), ("no ids",)]
    got = [r[0] for r in spark.createDataFrame(urls, "u string").select(group_ids("u")).collect()]
    assert got == [["g1", "g%202"], []]


def test_harvest_stops_at_the_documented_characters(spark):
    body = ('see <https://a.example.test/x?r=1> and "http://b.example.test/y,z" then '
            'HTTPS://upper.example.test no; https://c.example.test/p#frag https://d.example.test/é '
            'https://a.example.test/x?r=1')
    got = spark.createDataFrame([(body,)], "b string").select(harvest("b")).first()[0]
    assert got == ["https://a.example.test/x?r=1>", "http://b.example.test/y,z", "https://c.example.test/p",
                   "https://d.example.test/", "https://a.example.test/x?r=1"]


def test_ledger_reading_tolerates_short_and_long_rows(spark):
    lines = spark.createDataFrame([
        (1, "Report links"), (2, ""), (3, "   "), (4, "# comment"), (5, "https://r.example.test/a,2025-01-01,Success"),
        (6, "https://r.example.test/b,2025-01-02"), (7, "https://r.example.test/c?x=1,2,3,2025-01-03,Pending"),
        (8, "  https://r.example.test/d,2025-01-04,Error: API fetch failed  "), (9, " #not a comment")],
        "line_id bigint, line string")
    got = [tuple(r) for r in lg.read_ledger(lines).orderBy("line_id").collect()]
    assert got == [(1, "Report links", None, None), (5, "https://r.example.test/a", "2025-01-01", "Success"),
                   (6, "https://r.example.test/b", "2025-01-02", None),
                   (7, "https://r.example.test/c?x=1", "2", "3"),
                   (8, "https://r.example.test/d", "2025-01-04", "Error: API fetch failed"),
                   (9, "#not a comment", None, None)]


def test_split_register_and_apply(spark):
    ledger = spark.createDataFrame([
        (1, "https://r.example.test/a", "2025-01-01T00:00:00", "Pending"),
        (2, "https://r.example.test/a", "2025-01-02T00:00:00", "Success"),
        (3, "https://r.example.test/b", "2025-01-03T00:00:00", "Pending")],
        "line_id bigint, url string, import_date string, status string")
    queue = lg.validate_urls(spark.createDataFrame([
        (1, "q", "https://r.example.test/a"), (2, "q", "https://r.example.test/new"),
        (3, "q", "https://r.example.test/new"), (4, "q", "r.example.test/noscheme")],
        "line_id bigint, queue string, url string"))
    split = {r["url"]: (r["known"], r["to_import"]) for r in lg.split_known_urls(queue, ledger).collect()}
    assert split == {"https://r.example.test/a": (True, False), "https://r.example.test/new": (False, True)}
    forced = {r["url"]: r["to_import"] for r in lg.split_known_urls(queue, ledger, force=True).collect()}
    assert forced == {"https://r.example.test/a": True, "https://r.example.test/new": True}

    registered = lg.register_urls(ledger, lg.split_known_urls(queue, ledger), "2025-02-01T00:00:00").collect()
    assert len(registered) == 4
    assert ("https://r.example.test/new", "2025-02-01T00:00:00", "Pending") in [tuple(r) for r in registered]

    updates = spark.createDataFrame([
        ("https://r.example.test/a", "Error: Redirect failed", "2025-03-01T00:00:00"),
        ("https://r.example.test/a", "Success", "2025-03-02T00:00:00"),
        ("https://r.example.test/unknown", "Success", "2025-03-03T00:00:00")], "url string, status string, at string")
    applied = [tuple(r) for r in lg.apply_statuses(ledger, updates).orderBy("line_id").collect()]
    assert applied == [(1, "https://r.example.test/a", "2025-03-02T00:00:00", "Success"),
                       (2, "https://r.example.test/a", "2025-03-02T00:00:00", "Success"),
                       (3, "https://r.example.test/b", "2025-01-03T00:00:00", "Pending")]


def test_resolve_and_outcomes(spark):
    dest = "https://r.example.test/combine?ReportId=c1"
    links = spark.createDataFrame([
        ("https://mail.example.test/t?p=seen",), (f"https://mail.example.test/t?p={_token(dest)}",),
        ("https://mail.example.test/t?p=failed",), ("https://r.example.test/report?r=r1",),
        ("https://r.example.test/report?r=missing",), ("https://r.example.test/report?x=1",),
        ("https://r.example.test/combine?ReportId=r1",)], "url string")
    redirects = spark.createDataFrame([
        ("https://mail.example.test/t?p=seen", "https://r.example.test/report?r=r1"),
        ("https://mail.example.test/t?p=failed", None)], "url string, final_url string")
    resolved = lg.with_report_id(lg.resolve_links(links, redirects))
    resolved = resolved.withColumn("requested_kind", lg.requested_kind(F.col("final_url")))
    docs = spark.createDataFrame([("r1", False), ("c1", True)], "report_id string, is_combine boolean")
    got = {r["url"]: r["status"] for r in lg.import_outcomes(resolved, docs).collect()}
    assert got == {
        "https://mail.example.test/t?p=seen": lg.SUCCESS,
        f"https://mail.example.test/t?p={_token(dest)}": lg.SUCCESS_COMBINE,
        "https://mail.example.test/t?p=failed": lg.REDIRECT_FAILED,
        "https://r.example.test/report?r=r1": lg.SUCCESS,
        "https://r.example.test/report?r=missing": lg.FETCH_FAILED_REGULAR,
        "https://r.example.test/report?x=1": lg.NO_REPORT_ID,
        "https://r.example.test/combine?ReportId=r1": lg.SUCCESS,   # a regular document asked for as a test
    }


def test_tokens_decode_without_earlier_redirects(spark):
    import base64
    import json

    from shotlake.operators.ledger import resolve_links

    token = base64.urlsafe_b64encode(json.dumps({"p": json.dumps({"url": "https://x.example.test/?r=1"})}).encode()).decode()
    host = "https://mail.example.test/track"
    want = {f"{host}?p={token}": "https://x.example.test/?r=1", f"{host}?p=broken": None, f"{host}?q=1": f"{host}?q=1",
            f"https://other.example.test/?p={token}": f"https://other.example.test/?p={token}"}
    links = spark.createDataFrame([(u,) for u in want], "url string")
    none = spark.createDataFrame([], "url string, final_url string, resolved_at timestamp")
    assert {r["url"]: r["final_url"] for r in resolve_links(links, none).collect()} == want


def test_tokens_with_other_than_url_safe_characters_do_not_decode(spark):
    import base64
    import json

    from shotlake.functions.urls import token_destination

    # A made-up link whose base64 text holds both characters that URL-safe spelling replaces.
    url = "https://reports.example.test/?r=??>>~~"
    token = base64.b64encode(json.dumps({"p": json.dumps({"url": url})}).encode()).decode()
    assert "+" in token or "/" in token
    safe = token.replace("+", "-").replace("/", "_")
    links = [(f"https://mail.example.test/t?p={t}",) for t in (safe, safe.rstrip("="), token, safe + "!")]
    found = spark.createDataFrame(links, "url string").select(token_destination("url").alias("to")).collect()
    assert [r.to for r in found] == [url, url, None, None]
