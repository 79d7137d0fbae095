"""Named queries over a folder of the project's Parquet tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a lazy DataFrame. Day-based
reports take the day as a keyword (``day``) defaulting to ``REPORT_DAY``.
"""

from pyspark.sql import DataFrame, SparkSession

from accesslens.config import SITE_PREFIX
from accesslens.operators import (
    affinity,
    approx,
    bundles,
    dashboard,
    forecast,
    geo,
    graph,
    history,
    parse,
    quality,
    reports,
    segments,
    sessions,
    slices,
    traffic,
)
from accesslens.sources.tables import access_history, ip_ranges, log_lines, read_table

# The day the day-based named queries report on unless told otherwise.
REPORT_DAY = "20240510"


def _parsed(spark: SparkSession, tables_dir: str, day: str | None = None, keep: tuple = ()) -> DataFrame:
    return parse.parse_access_log(log_lines(spark, tables_dir), ip_ranges(spark, tables_dir), SITE_PREFIX, keep, day)


def _requests(spark: SparkSession, tables_dir: str, day: str | None = None, keep: tuple = ()) -> DataFrame:
    """The access table without cities, for queries that use none. An unusable
    range table still raises an error, as it does for every other query."""
    geo.assert_valid_ranges(ip_ranges(spark, tables_dir))
    return parse.accepted_lines(log_lines(spark, tables_dir), SITE_PREFIX, keep, day)


def _video_slice(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    return slices.filter_day_video(_parsed(spark, tables_dir, day), day)


# --- parsing -------------------------------------------------------------


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir)


def reject_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.reject_malformed_lines(log_lines(spark, tables_dir))


def split_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.split_log_fields(log_lines(spark, tables_dir))


def cast_log_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.cast_log_numbers(log_lines(spark, tables_dir))


def extract_content_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.extract_content_key(log_lines(spark, tables_dir))


def derive_day_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.derive_day_key(log_lines(spark, tables_dir))


# --- geography -----------------------------------------------------------


def enrich_ip_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.enrich_ip_city(access_history(spark, tables_dir), ip_ranges(spark, tables_dir))


def validate_ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.validate_ip_ranges(ip_ranges(spark, tables_dir))


def ip_range_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.ip_range_hits(parse.accepted_lines(log_lines(spark, tables_dir)), ip_ranges(spark, tables_dir))


# --- one day's slices and reports ---------------------------------------


def filter_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return slices.filter_day(_parsed(spark, tables_dir, day), day)


def filter_day_video(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return _video_slice(spark, tables_dir, day)


def video_views(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.video_views(slices.filter_day_video(_requests(spark, tables_dir, day), day))


def video_views_sql(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.video_views_sql(spark, _requests(spark, tables_dir, day), day)


def video_traffic(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.video_traffic(slices.filter_day_video(_requests(spark, tables_dir, day), day))


def city_content_views(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.city_content_views(_video_slice(spark, tables_dir, day))


def city_content_rank(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.city_content_rank(city_content_views(spark, tables_dir, day))


def city_views_ascending(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.city_views_ascending(city_content_views(spark, tables_dir, day))


def city_top_videos(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.city_top(_video_slice(spark, tables_dir, day))


def city_top_content(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.city_top_content(_parsed(spark, tables_dir, day), day)


def videos_by_views(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.videos_by_views(video_views(spark, tables_dir, day))


def videos_by_views_ascending(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.videos_by_views(video_views(spark, tables_dir, day), ascending=True)


def videos_by_traffic(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return reports.videos_by_traffic(video_traffic(spark, tables_dir, day))


# --- all days ------------------------------------------------------------


def city_top_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_top_by_type(_parsed(spark, tables_dir))


def city_top_videos_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_top_videos_all_days(_parsed(spark, tables_dir))


# --- traffic analytics ---------------------------------------------------


def daily_content_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_content_mix(_requests(spark, tables_dir))


def hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_requests(_requests(spark, tables_dir))


def city_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.city_daily_traffic(_parsed(spark, tables_dir))


def unknown_ip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.unknown_ip_share(_parsed(spark, tables_dir))


def top_ips_by_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_ips_by_requests(_parsed(spark, tables_dir))


def heavy_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.heavy_ips(_requests(spark, tables_dir))


def distinct_visitors_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.distinct_visitors_per_video(_requests(spark, tables_dir))


def traffic_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.traffic_percentiles(_requests(spark, tables_dir))


def approx_distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_visitors(_requests(spark, tables_dir))


def approx_traffic_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_traffic_quantiles(_requests(spark, tables_dir))


def approx_heavy_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_videos(_requests(spark, tables_dir))


# --- history of the stored access table ----------------------------------


def stored_daily_video_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.stored_daily_video_views(access_history(spark, tables_dir))


def rolling_7day_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rolling_7day_views(access_history(spark, tables_dir))


def day_over_day_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.day_over_day_views(access_history(spark, tables_dir))


def video_rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.video_rank_movement(access_history(spark, tables_dir))


def first_seen_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.first_seen_content(access_history(spark, tables_dir))


def new_vs_returning_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.new_vs_returning_visitors(access_history(spark, tables_dir))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.visitor_retention(access_history(spark, tables_dir))


# --- data quality ----------------------------------------------------------


def dedupe_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_access_lines(log_lines(spark, tables_dir))


def file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.file_quality(log_lines(spark, tables_dir), ip_ranges(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reject_summary(log_lines(spark, tables_dir))


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals_by_day(_requests(spark, tables_dir, keep=("file_name", "arrived")))


def reconcile_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_reports(read_table(spark, tables_dir, "day_video_access_stat"), access_history(spark, tables_dir))


# --- sessions, graphs and learned groupings --------------------------------


def sessionize_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.sessionize_visits(_requests(spark, tables_dir))


def video_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.video_transition_rank(sessions.transition_edges(_requests(spark, tables_dir)))


def co_viewed_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.co_viewed_videos(_requests(spark, tables_dir))


def related_video_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.related_video_recommendations(_requests(spark, tables_dir))


def visitor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.visitor_segments(_requests(spark, tables_dir))


def course_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bundles.course_bundles(read_table(spark, tables_dir, "learner_requests"))


def dashboard_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_totals(access_history(spark, tables_dir))


def video_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.video_demand_forecast(access_history(spark, tables_dir))
