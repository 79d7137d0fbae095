"""Trends over the stored access table: daily views, rolling windows, day-over-
day change, rank movement, first sightings and returning visitors.

Every query first reduces rows to one per (day, key); windows then run over
those daily rows, partitioned by content id or address, so a window partition
holds at most one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.config import VIDEO



def day_number(day):
    """Days since 1970-01-01 for a ``yyyyMMdd`` key (null if it is not one)."""
    return F.unix_date(F.try_to_date(day, "yyyyMMdd"))


def daily_video_counts(access: DataFrame, cms_type: str = VIDEO) -> DataFrame:
    """``day, cms_id, times, traffics`` for one content type."""
    videos = access.where(F.col("cms_type") == F.lit(cms_type))
    return videos.groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times"), F.sum("traffic").alias("traffics"))


def stored_daily_video_views(access: DataFrame) -> DataFrame:
    """Views and bytes per video for every day of the stored table."""
    return daily_video_counts(access)


def rolling_7day_views(access: DataFrame, days: int = 7) -> DataFrame:
    """Per video and day with requests: that day's requests and the requests
    over the ``days`` calendar days ending that day (missing days count 0)."""
    daily = daily_video_counts(access).withColumn("_d", day_number(F.col("day")))
    frame = Window.partitionBy("cms_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select("day", "cms_id", "times", F.sum("times").over(frame).alias("views_7d"))


def day_over_day_views(access: DataFrame) -> DataFrame:
    """Per video and day with requests: requests, the previous calendar day's
    requests (0 when none, null when that day precedes the table) and the
    change."""
    first_day = access.agg(F.min(day_number(F.col("day")))).first()[0]
    daily = daily_video_counts(access).withColumn("_d", day_number(F.col("day")))
    order = Window.partitionBy("cms_id").orderBy("_d")
    with_prev = daily.select("*", F.lag("_d").over(order).alias("_pd"), F.lag("times").over(order).alias("_pt"))
    prev = (
        F.when(F.col("_d") - 1 < F.lit(first_day), F.lit(None).cast("bigint"))
        .when(F.col("_pd") == F.col("_d") - 1, F.col("_pt"))
        .otherwise(F.lit(0).cast("bigint"))
    )
    out = with_prev.withColumn("prev_times", prev)
    return out.select("day", "cms_id", "times", "prev_times", (F.col("times") - F.col("prev_times")).alias("change"))


def video_rank_movement(access: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` most requested videos with their rank in the
    previous calendar day's full ranking (null when absent)."""
    daily = daily_video_counts(access).withColumn("_d", day_number(F.col("day")))
    order = Window.partitionBy("day").orderBy(F.col("times").desc(), F.col("cms_id").asc())
    ranked = daily.withColumn("view_rank", F.row_number().over(order))
    top = ranked.where(F.col("view_rank") <= F.lit(k)).alias("t")
    prev = ranked.select(
        (F.col("_d") + 1).alias("_next"), F.col("cms_id").alias("_pid"), F.col("view_rank").alias("prev_rank")
    )
    joined = top.join(prev, (F.col("t._d") == F.col("_next")) & (F.col("t.cms_id") == F.col("_pid")), "left")
    return joined.select("day", "view_rank", "cms_id", "times", "prev_rank")


def first_seen_content(access: DataFrame) -> DataFrame:
    """Per content item (non-empty type, case kept): first and last request
    time, the day of the first, distinct days seen and requests."""
    typed = access.where(F.col("cms_type") != F.lit(""))
    per_day = typed.groupBy("cms_type", "cms_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("t0"), F.max("time").alias("t1")
    )
    return per_day.groupBy("cms_type", "cms_id").agg(
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
        F.min_by("day", "t0").alias("first_day"),
        F.count(F.lit(1)).alias("days_seen"),
        F.sum("n").alias("requests"),
    )


def new_vs_returning_visitors(access: DataFrame) -> DataFrame:
    """Per day: distinct addresses, those never seen on an earlier day, and
    those returning."""
    visits = access.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("_n"))
    first = visits.withColumn("_first", F.min("day").over(Window.partitionBy("ip")))
    per_day = first.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"), F.count(F.when(F.col("day") == F.col("_first"), F.lit(1))).alias("new_visitors")
    )
    return per_day.withColumn("returning", F.col("visitors") - F.col("new_visitors"))


def visitor_retention(access: DataFrame) -> DataFrame:
    """Of the addresses first seen on ``cohort_day``, how many were seen again
    ``days_since`` calendar days later. Rows whose day is not a real date in
    eight digits are left out; a day on which none of a cohort came has no row."""
    dated = access.where(F.col("day").rlike(r"^[0-9]{8}\z")).select("ip", day_number(F.col("day")).alias("_d"))
    visits = dated.where(F.col("_d").isNotNull()).distinct()
    since_first = visits.withColumn("_first", F.min("_d").over(Window.partitionBy("ip")))
    returned = since_first.groupBy("_first", (F.col("_d") - F.col("_first")).alias("days_since")).agg(
        F.count(F.lit(1)).alias("returned"))
    # one row per cohort and day remains; everyone is there on day 0
    size = F.max(F.when(F.col("days_since") == 0, F.col("returned"))).over(Window.partitionBy("_first"))
    return returned.withColumn("cohort_size", size).select(
        F.date_format(F.date_from_unix_date("_first"), "yyyyMMdd").alias("cohort_day"), "days_since", "cohort_size",
        "returned", (F.col("returned") / F.col("cohort_size")).alias("retention"))


# The history queries restated in portable SQL (DuckDB dialect).
STORED_DAILY_VIDEO_VIEWS_SQL = """
SELECT day, cms_id, count(*) AS times, CAST(sum(traffic) AS BIGINT) AS traffics
FROM access_history WHERE cms_type = 'video' GROUP BY day, cms_id
"""
ROLLING_7DAY_VIEWS_SQL = f"""
WITH d AS (SELECT day, cms_id, times, strptime(day, '%Y%m%d')::DATE AS dt FROM ({STORED_DAILY_VIDEO_VIEWS_SQL}))
SELECT a.day, a.cms_id, a.times, CAST(sum(b.times) AS BIGINT) AS views_7d
FROM d a JOIN d b ON a.cms_id = b.cms_id AND b.dt BETWEEN a.dt - 6 AND a.dt
GROUP BY a.day, a.cms_id, a.times
"""
DAY_OVER_DAY_VIEWS_SQL = f"""
WITH d AS (SELECT day, cms_id, times, strptime(day, '%Y%m%d')::DATE AS dt FROM ({STORED_DAILY_VIDEO_VIEWS_SQL})),
f AS (SELECT min(strptime(day, '%Y%m%d')::DATE) AS first_dt FROM access_history)
SELECT a.day, a.cms_id, a.times,
       CASE WHEN a.dt - 1 < f.first_dt THEN NULL ELSE coalesce(b.times, 0) END AS prev_times,
       a.times - CASE WHEN a.dt - 1 < f.first_dt THEN NULL ELSE coalesce(b.times, 0) END AS change
FROM d a CROSS JOIN f LEFT JOIN d b ON a.cms_id = b.cms_id AND b.dt = a.dt - 1
"""
VIDEO_RANK_MOVEMENT_SQL = f"""
WITH r AS (
  SELECT day, cms_id, times, strptime(day, '%Y%m%d')::DATE AS dt,
         CAST(row_number() OVER (PARTITION BY day ORDER BY times DESC, cms_id) AS INTEGER) AS view_rank
  FROM ({STORED_DAILY_VIDEO_VIEWS_SQL})
)
SELECT a.day, a.view_rank, a.cms_id, a.times, b.view_rank AS prev_rank
FROM r a LEFT JOIN r b ON a.cms_id = b.cms_id AND b.dt = a.dt - 1
WHERE a.view_rank <= 10
"""
FIRST_SEEN_CONTENT_SQL = """
SELECT cms_type, cms_id, min(time) AS first_time, max(time) AS last_time, arg_min(day, time) AS first_day,
       count(DISTINCT day) AS days_seen, count(*) AS requests
FROM access_history WHERE cms_type <> '' GROUP BY cms_type, cms_id
"""
NEW_VS_RETURNING_SQL = """
WITH v AS (SELECT DISTINCT day, ip FROM access_history),
f AS (SELECT ip, min(day) AS first_day FROM v GROUP BY ip)
SELECT day, count(*) AS visitors, count(*) FILTER (WHERE day = first_day) AS new_visitors,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning
FROM v JOIN f USING (ip) GROUP BY day
"""
VISITOR_RETENTION_SQL = """
WITH v AS (
  SELECT DISTINCT ip, try_strptime(day, '%Y%m%d')::DATE AS d FROM access_history
  WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
),
f AS (SELECT ip, min(d) AS c FROM v GROUP BY ip),
s AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c)
SELECT strftime(c, '%Y%m%d') AS cohort_day, CAST(d - c AS INTEGER) AS days_since, cohort_size,
       count(*) AS returned, count(*) / cohort_size AS retention
FROM v JOIN f USING (ip) JOIN s USING (c) GROUP BY c, d, cohort_size
"""
