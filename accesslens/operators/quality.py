"""Data quality of the raw log and the report tables: repeated deliveries,
per-file parse outcomes, reject reasons, late lines and report drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.config import DAY_PATTERN, SITE_PREFIX, UNKNOWN_CITY, VIDEO
from accesslens.operators.geo import locate
from accesslens.operators.parse import classify_lines



def dedupe_access_lines(lines: DataFrame) -> DataFrame:
    """One row per delivery (file_name, line_no): the copy that arrived
    first, then the smallest text. Equal text on other lines is kept."""
    first = lines.groupBy("file_name", "line_no").agg(F.min(F.struct("arrived", "value")).alias("_c"))
    return first.select("file_name", "line_no", "_c.arrived", "_c.value")


def file_quality(lines: DataFrame, ranges: DataFrame, prefix: str = SITE_PREFIX, unknown: str = UNKNOWN_CITY) -> DataFrame:
    """Per log file: rows, distinct line numbers, accepted and rejected rows,
    accepted rows with no city, first and last arrival."""
    accepted = F.col("reason").isNull()
    classified = classify_lines(lines.select("file_name", "line_no", "arrived", "value"), prefix).select(
        "file_name", "line_no", "arrived", accepted.alias("ok"), F.when(accepted, F.col("ip")).alias("ip"))
    placeless = F.coalesce(F.col("_range_city"), F.lit(unknown)) == F.lit(unknown)
    per_line = locate(classified, ranges).groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ok").alias("acc"), F.count_if(F.col("ok") & placeless).alias("unk"),
        F.min("arrived").alias("a0"), F.max("arrived").alias("a1")
    )
    out = per_line.groupBy("file_name").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("acc").alias("accepted"),
        F.sum("unk").alias("unknown_city"),
        F.min("a0").alias("first_arrived"),
        F.max("a1").alias("last_arrived"),
    )
    return out.select(
        "file_name", "rows", "distinct_lines", "accepted",
        (F.col("rows") - F.col("accepted")).alias("rejected"), "unknown_city", "first_arrived", "last_arrived",
    )


def reject_summary(lines: DataFrame, prefix: str = SITE_PREFIX) -> DataFrame:
    """Per file and reject reason: rejected rows, their share of the file's
    rows and the smallest rejected text as an example."""
    classified = classify_lines(lines.select("file_name", "value"), prefix)
    per_reason = classified.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("value").alias("example")
    )
    file_rows = F.sum("lines").over(Window.partitionBy("file_name"))
    shared = per_reason.withColumn("share", F.col("lines").cast("double") / file_rows)
    return shared.where(F.col("reason").isNotNull()).select("file_name", "reason", "lines", "share", "example")


def late_arrivals_by_day(parsed_with_arrival: DataFrame, publish_hours: int = 2) -> DataFrame:
    """Per report day (eight-digit key): rows that arrived after the day's
    reports were built (``publish_hours`` after the day closed), the files
    they came from and the last arrival. Those days need a reload."""
    days = parsed_with_arrival.where(F.col("day").rlike(DAY_PATTERN))
    day_start = F.try_to_date(F.col("day"), "yyyyMMdd").cast("timestamp_ntz")
    built_at = F.timestamp_add("HOUR", F.lit(24 + publish_hours), day_start)
    late = days.where(F.col("arrived") > built_at)
    per_file = late.groupBy("day", "file_name").agg(F.count(F.lit(1)).alias("n"), F.max("arrived").alias("a"))
    return per_file.groupBy("day").agg(
        F.sum("n").alias("late_lines"), F.count(F.lit(1)).alias("late_files"), F.max("a").alias("last_arrived")
    )


def reconcile_reports(stored_views: DataFrame, access: DataFrame, cms_type: str = VIDEO) -> DataFrame:
    """Compare a stored views report with a recount from the access table on
    the days the report covers: missing, extra, duplicated, different or
    matching (day, video) rows."""
    stored = stored_views.groupBy("day", "cms_id").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.when(F.min("times") == F.max("times"), F.min("times")).alias("stored_times"),
    )
    covered = stored_views.select("day").distinct()
    recount = (
        access.where(F.col("cms_type") == F.lit(cms_type))
        .join(covered, "day", "left_semi")
        .groupBy("day", "cms_id")
        .agg(F.count(F.lit(1)).alias("computed_times"))
    )
    both = stored.join(recount, ["day", "cms_id"], "full_outer")
    rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(rows == 0, "missing")
        .when(F.col("computed_times").isNull(), "extra")
        .when(rows > 1, "duplicated")
        .when(~F.coalesce(F.col("stored_times") == F.col("computed_times"), F.lit(False)), "different")
        .otherwise("match")
    )
    return both.select(
        "day", "cms_id", rows.alias("stored_rows"), "stored_times", "computed_times", status.alias("status")
    )


def _sql_lines():
    from accesslens.operators.parse import LINE_FIELDS_SQL, PARSED_LINES_SQL

    return LINE_FIELDS_SQL, PARSED_LINES_SQL


_LINES, _PARSED = _sql_lines()

# The quality queries restated in portable SQL (DuckDB dialect).
DEDUPE_ACCESS_LINES_SQL = """
SELECT file_name, line_no, arg_min(arrived, (arrived, value)) AS arrived, arg_min(value, (arrived, value)) AS value
FROM access_lines GROUP BY file_name, line_no
"""
FILE_QUALITY_SQL = f"""
WITH l AS (SELECT file_name, line_no, arrived, reason FROM ({_LINES})),
a AS (SELECT file_name, count(*) AS accepted, count(*) FILTER (WHERE city = 'unknown') AS unknown_city
      FROM ({_PARSED}) GROUP BY file_name)
SELECT file_name, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
       coalesce(max(a.accepted), 0) AS accepted, count(*) - coalesce(max(a.accepted), 0) AS rejected,
       coalesce(max(a.unknown_city), 0) AS unknown_city, min(arrived) AS first_arrived, max(arrived) AS last_arrived
FROM l LEFT JOIN a USING (file_name) GROUP BY file_name
"""
REJECT_SUMMARY_SQL = f"""
WITH l AS (SELECT file_name, value, reason FROM ({_LINES})),
t AS (SELECT file_name, count(*) AS total FROM l GROUP BY file_name)
SELECT file_name, reason, count(*) AS lines, count(*)::DOUBLE / max(total) AS share, min(value) AS example
FROM l JOIN t USING (file_name) WHERE reason IS NOT NULL GROUP BY file_name, reason
"""
LATE_ARRIVALS_SQL = f"""
SELECT day, count(*) AS late_lines, count(DISTINCT file_name) AS late_files, max(arrived) AS last_arrived
FROM ({_PARSED})
WHERE regexp_full_match(day, '[0-9]{{8}}')
  AND arrived > strptime(day, '%Y%m%d') + INTERVAL 26 HOUR
GROUP BY day
"""
RECONCILE_REPORTS_SQL = """
WITH s AS (SELECT day, cms_id, count(*) AS stored_rows,
                  CASE WHEN min(times) = max(times) THEN min(times) END AS stored_times
           FROM day_video_access_stat GROUP BY day, cms_id),
c AS (SELECT day, cms_id, count(*) AS computed_times FROM access_history
      WHERE cms_type = 'video' AND day IN (SELECT day FROM day_video_access_stat) GROUP BY day, cms_id)
SELECT coalesce(s.day, c.day) AS day, coalesce(s.cms_id, c.cms_id) AS cms_id,
       coalesce(s.stored_rows, 0) AS stored_rows, s.stored_times, c.computed_times,
       CASE WHEN coalesce(s.stored_rows, 0) = 0 THEN 'missing'
            WHEN c.computed_times IS NULL THEN 'extra'
            WHEN s.stored_rows > 1 THEN 'duplicated'
            WHEN s.stored_times IS DISTINCT FROM c.computed_times THEN 'different'
            ELSE 'match' END AS status
FROM s FULL OUTER JOIN c ON s.day = c.day AND s.cms_id = c.cms_id
"""
