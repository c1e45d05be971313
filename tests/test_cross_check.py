"""Each job that has a plain-SQL statement of its result is compared with DuckDB over the same tables.

The statements live beside the jobs; DuckDB reads the same Parquet files,
so the two engines must agree row for row (floats within tolerance). The
odd tables add NULLs, repeated rows and repeated keys.
"""

import os

import pytest

from shotlake.plans import links, pages, reports, shots
from tests.compare import assert_same_rows, duckdb_frame

CHECKED = {
    "dedup_shots": (shots.dedup_shots, shots.DEDUP_SHOTS_SQL),
    "club_analysis": (shots.club_analysis, shots.CLUB_ANALYSIS_SQL),
    "club_metric_stats": (shots.club_metric_stats, shots.CLUB_METRIC_STATS_SQL),
    "dataset_overview": (shots.dataset_overview, shots.DATASET_OVERVIEW_SQL),
    "club_performance": (shots.club_performance, shots.CLUB_PERFORMANCE_SQL),
    "club_dispersion": (shots.club_dispersion, shots.CLUB_DISPERSION_SQL),
    "club_box_stats": (shots.club_box_stats, shots.CLUB_BOX_STATS_SQL),
    "player_club_summary": (shots.player_club_summary, shots.PLAYER_CLUB_SUMMARY_SQL),
    "dispersion_points": (shots.dispersion_points, shots.DISPERSION_POINTS_SQL),
    "path_face_points": (shots.path_face_points, shots.PATH_FACE_POINTS_SQL),
    "merge_counts": (shots.merge_counts, shots.MERGE_COUNTS_SQL),
    "audit_duplicate_shots": (shots.audit_duplicate_shots, shots.AUDIT_DUPLICATE_SHOTS_SQL),
    "with_mph": (shots.with_mph, shots.WITH_MPH_SQL),
    "shot_sequence": (shots.shot_sequence, shots.SHOT_SEQUENCE_SQL),
    "club_trends": (shots.club_trends, shots.CLUB_TRENDS_SQL),
    "player_progress": (shots.player_progress, shots.PLAYER_PROGRESS_SQL),
    "club_outlier_shots": (shots.club_outlier_shots, shots.CLUB_OUTLIER_SHOTS_SQL),
    "club_gaps": (shots.club_gaps, shots.CLUB_GAPS_SQL),
    "report_overlap": (shots.report_overlap, shots.REPORT_OVERLAP_SQL),
    "club_category": (shots.club_category, shots.CLUB_CATEGORY_SQL),
    "widen_metrics": (shots.widen_metrics, shots.WIDEN_METRICS_SQL),
    "read_reports": (reports.read_reports, reports.READ_REPORTS_SQL),
    "latest_payloads": (reports.latest_payloads, reports.LATEST_PAYLOADS_SQL),
    "classify_reports": (reports.classify_reports, reports.CLASSIFY_REPORTS_SQL),
    "read_ledger": (links.read_ledger, links.READ_LEDGER_SQL),
    "pending_urls": (links.pending_urls, links.PENDING_URLS_SQL),
    "read_url_queue": (links.read_url_queue, links.READ_URL_QUEUE_SQL),
    "validate_urls": (links.validate_urls, links.VALIDATE_URLS_SQL),
    "split_known_urls": (links.split_known_urls, links.SPLIT_KNOWN_URLS_SQL),
    "harvest_urls": (links.harvest_urls, links.HARVEST_URLS_SQL),
    "explode_group_ids": (links.explode_group_ids, links.EXPLODE_GROUP_IDS_SQL),
    "apply_statuses": (links.apply_statuses, links.APPLY_STATUSES_SQL),
    "filter_api_requests": (pages.filter_api_requests, pages.FILTER_API_REQUESTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_sql(spark, data_root, name, folder):
    job, sql = CHECKED[name]
    path = os.path.join(data_root, folder)
    assert_same_rows(job(spark, path), duckdb_frame(sql, path))
