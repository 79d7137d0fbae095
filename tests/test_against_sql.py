"""Every named query compared with its restatement in portable SQL, run by
DuckDB over the same tables. The SQL shares no code with the Spark plans."""

import pytest

from accesslens.operators import affinity, dashboard, geo, history, parse, quality, reports, sessions, traffic
from accesslens.plans import catalog
from tests.conftest import duck, rows_of, same_rows, sql_rows

DAY = catalog.REPORT_DAY

CASES = [
    (catalog.parse_access_log, parse.ACCESS_TABLE_SQL, False),
    (catalog.reject_malformed_lines, parse.REJECTED_LINES_SQL, False),
    (catalog.split_log_fields, parse.SPLIT_FIELDS_SQL, False),
    (catalog.cast_log_numbers, parse.TRAFFIC_NUMBERS_SQL, False),
    (catalog.extract_content_key, parse.CONTENT_KEYS_SQL, False),
    (catalog.derive_day_key, parse.DAY_KEYS_SQL, False),
    (catalog.enrich_ip_city, geo.ENRICHED_HISTORY_SQL, False),
    (catalog.validate_ip_ranges, geo.RANGE_PROBLEMS_SQL, False),
    (catalog.ip_range_hits, geo.RANGE_HITS_SQL, False),
    (catalog.filter_day, reports.DAY_SLICE_SQL, False),
    (catalog.filter_day_video, reports.DAY_VIDEO_SLICE_SQL, False),
    (catalog.video_views, reports.VIDEO_VIEWS_SQL, False),
    (catalog.video_views_sql, reports.VIDEOS_BY_VIEWS_SQL, True),
    (catalog.video_traffic, reports.VIDEO_TRAFFIC_SQL, False),
    (catalog.city_content_views, reports.CITY_VIEWS_SQL, False),
    (catalog.city_content_rank, reports.CITY_RANK_SQL, False),
    (catalog.city_top_videos, reports.CITY_TOP_VIDEOS_SQL, False),
    (catalog.city_top_content, reports.CITY_TOP_CONTENT_SQL, False),
    (catalog.city_top_by_type, reports.CITY_TOP_BY_TYPE_SQL, False),
    (catalog.city_top_videos_all_days, reports.CITY_TOP_ALL_DAYS_SQL, False),
    (catalog.videos_by_views, reports.VIDEOS_BY_VIEWS_SQL, True),
    (catalog.videos_by_views_ascending, reports.VIDEOS_BY_VIEWS_ASCENDING_SQL, True),
    (catalog.videos_by_traffic, reports.VIDEOS_BY_TRAFFIC_SQL, True),
    (catalog.city_views_ascending, reports.CITY_VIEWS_ASCENDING_SQL, True),
    (catalog.dashboard_totals, dashboard.DASHBOARD_TOTALS_SQL, False),
    (catalog.daily_content_mix, traffic.DAILY_CONTENT_MIX_SQL, False),
    (catalog.hourly_requests, traffic.HOURLY_REQUESTS_SQL, False),
    (catalog.city_daily_traffic, traffic.CITY_DAILY_TRAFFIC_SQL, False),
    (catalog.unknown_ip_share, traffic.UNKNOWN_IP_SHARE_SQL, False),
    (catalog.top_ips_by_requests, traffic.TOP_IPS_SQL, False),
    (catalog.heavy_ips, traffic.HEAVY_IPS_SQL, False),
    (catalog.distinct_visitors_per_video, traffic.DISTINCT_VISITORS_SQL, False),
    (catalog.traffic_percentiles, traffic.TRAFFIC_PERCENTILES_SQL, False),
    (catalog.stored_daily_video_views, history.STORED_DAILY_VIDEO_VIEWS_SQL, False),
    (catalog.rolling_7day_views, history.ROLLING_7DAY_VIEWS_SQL, False),
    (catalog.day_over_day_views, history.DAY_OVER_DAY_VIEWS_SQL, False),
    (catalog.video_rank_movement, history.VIDEO_RANK_MOVEMENT_SQL, False),
    (catalog.first_seen_content, history.FIRST_SEEN_CONTENT_SQL, False),
    (catalog.new_vs_returning_visitors, history.NEW_VS_RETURNING_SQL, False),
    (catalog.visitor_retention, history.VISITOR_RETENTION_SQL, False),
    (catalog.dedupe_access_lines, quality.DEDUPE_ACCESS_LINES_SQL, False),
    (catalog.file_quality, quality.FILE_QUALITY_SQL, False),
    (catalog.reject_summary, quality.REJECT_SUMMARY_SQL, False),
    (catalog.late_arrivals_by_day, quality.LATE_ARRIVALS_SQL, False),
    (catalog.reconcile_reports, quality.RECONCILE_REPORTS_SQL, False),
    (catalog.sessionize_visits, sessions.SESSIONIZE_VISITS_SQL, False),
    (catalog.co_viewed_videos, affinity.CO_VIEWED_VIDEOS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql, ordered):
    tables = f"{data_root}/{folder}"
    got = rows_of(query(spark, tables))
    want = sql_rows(duck(tables), sql.replace("{day}", DAY))
    if ordered:
        assert got == want
    else:
        ok, why = same_rows(got, want)
        assert ok, why
