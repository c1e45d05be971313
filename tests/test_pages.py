"""Stored report pages: a made-up page with awkward markup, and every stored capture."""

import os

from shotlake.operators import pages as pg
from shotlake.plans import pages as page_jobs
from shotlake.sources.html import read_page

# A made-up page: repeated header row, a short row, an empty row, unclosed cells and shot elements.
PAGE = """<html><body><div class="report-container" data-report='{"Id":"x"}'>
<table><tr><th>Club</th><th>Carry</th></tr>
<tr><td>7 Iron</td><td>150.5</td></tr>
<tr><th>Club</th><th>Carry</th></tr>
<tr><td>Driver</td></tr>
<tr></tr>
<tr><td>9 Iron<td>120</table>
<div class="shot" data-shot="1" data-id="a">First <b>shot</b></div>
<span data-shot="2">Second</span>
<script>var data = {"shots": []};</script>
<script src="https://r.example.test/api/v1/report.js"></script>
</div></body></html>"""


def test_page_reader_finds_tables_and_shots():
    found = read_page(PAGE)
    assert found["error"] is None and found["has_container"]
    assert found["data_report"] == '{"Id":"x"}'
    rows = [t["cells"] for t in found["tables"]]
    assert rows == [{"Club": "7 Iron", "Carry": "150.5"}, {"Club": "Driver"}, {"Club": "9 Iron", "Carry": "120"}]
    assert [(e["text"], e["data_shot"], e["data_id"]) for e in found["elements"]] == [
        ("First shot", "1", "a"), ("Second", "2", None)]
    assert found["elements"][0]["html"] == "First <b>shot</b>"


def test_page_reader_never_raises():
    for page in ["", "<", "<table><tr><td>unclosed", "<div class='shot'>", "\x00<p>"]:
        assert read_page(page)["error"] is None or isinstance(read_page(page)["error"], str)


def test_page_jobs_on_made_up_capture(spark):
    pages = spark.createDataFrame(
        [(1, "https://r.example.test/p", PAGE, None, '{"reportData":1}', None, "", ["getApiReport", "style.css"])],
        "page_id bigint, url string, html string, window_report_data string, window_data string, "
        "window_shot_data string, stored_report_data string, request_names array<string>")
    parsed = pg.parse_pages(pages)
    picked = pg.select_page_payload(pages, parsed).first()
    assert (picked["source"], picked["payload"]) == ("window.data", '{"reportData":1}')
    assert [r["name"] for r in pg.filter_api_requests(pages).collect()] == ["getApiReport"]
    scripts = {(r["kind"], r["value"]) for r in pg.mine_page_scripts(pages).collect()}
    assert ("api_url", "https://r.example.test/api/v1/report.js") in scripts
    assert any(k == "data_script" and "var data" in v for k, v in scripts)


def test_every_capture_is_summarised(spark, data_root):
    folder = os.path.join(data_root, "odd")
    n = spark.read.parquet(os.path.join(folder, "page_captures.parquet")).count()
    summary = page_jobs.page_scrape(spark, folder)
    assert summary.count() == n
    assert summary.select("page_id").distinct().count() == n
