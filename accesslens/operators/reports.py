"""The daily reports: views and bytes per video, and the top videos per city.

Counts are hash aggregations (partial before the shuffle, final after). The
per-city top k ranks the aggregated counts, never raw rows, with
``row_number`` partitioned by (day, city); Spark turns ``rank <= k`` with a
literal ``k`` into a group limit applied before and after the shuffle. Ties are
broken by the smaller content id, so results are deterministic.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.config import TOP_K, VIDEO
from accesslens.schema import REPORT_COLUMNS


def video_views(slice_: DataFrame) -> DataFrame:
    """Requests per (day, video) of a day slice: ``day, cms_id, times``."""
    return slice_.groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times"))


def video_traffic(slice_: DataFrame) -> DataFrame:
    """Bytes per (day, video) of a day slice: ``day, cms_id, traffics``. A sum
    beyond the 64-bit range raises rather than wraps (ANSI arithmetic)."""
    return slice_.groupBy("day", "cms_id").agg(F.sum("traffic").alias("traffics"))


def city_content_views(slice_: DataFrame) -> DataFrame:
    """Requests per (day, city, content id): ``day, city, cms_id, times``."""
    return slice_.groupBy("day", "city", "cms_id").agg(F.count(F.lit(1)).alias("times"))


def _rank_window(*groups: str) -> Window:
    return Window.partitionBy(*groups).orderBy(F.col("times").desc(), F.col("cms_id").asc())


def city_content_rank(counts: DataFrame) -> DataFrame:
    """Every (day, city, cms_id, times) row with ``times_rank``: its position in
    its (day, city) by count descending, then id ascending, from 1."""
    return counts.withColumn("times_rank", F.row_number().over(_rank_window("day", "city")))


def top_per_group(counts: DataFrame, groups: tuple, k: int = TOP_K) -> DataFrame:
    """The first ``k`` rows of each group by count descending, id ascending."""
    ranked = counts.withColumn("times_rank", F.row_number().over(_rank_window(*groups)))
    return ranked.where(F.col("times_rank") <= F.lit(k))


def city_top(access: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` content ids per (day, city) of the given rows, in the report's
    column order ``day, cms_id, city, times, times_rank``."""
    counts = city_content_views(access)
    return top_per_group(counts, ("day", "city"), k).select("day", "cms_id", "city", "times", "times_rank")


def city_top_videos(access: DataFrame, day: str, k: int = TOP_K, cms_type: str = VIDEO) -> DataFrame:
    """For one day, the ``k`` most requested videos in each city."""
    slice_ = access.where((F.col("day") == F.lit(day)) & (F.col("cms_type") == F.lit(cms_type)))
    return city_top(slice_, k)


def city_top_content(access: DataFrame, day: str, k: int = TOP_K) -> DataFrame:
    """For one day, the ``k`` most requested content ids in each city over all
    content types: ``video/7`` and ``code/7`` share one count, and pages
    without an id compete as id 0."""
    return city_top(access.where(F.col("day") == F.lit(day)), k)


def city_top_videos_all_days(access: DataFrame, k: int = TOP_K, cms_type: str = VIDEO) -> DataFrame:
    """The per-city top-``k`` video report for every day at once."""
    return city_top(access.where(F.col("cms_type") == F.lit(cms_type)), k)


def city_top_by_type(access: DataFrame, k: int = TOP_K) -> DataFrame:
    """For every day and non-empty content type, the top ``k`` ids per city."""
    typed = access.where(F.col("cms_type") != F.lit(""))
    counts = typed.groupBy("day", "cms_type", "city", "cms_id").agg(F.count(F.lit(1)).alias("times"))
    return top_per_group(counts, ("day", "cms_type", "city"), k).select(
        "day", "cms_type", "city", "cms_id", "times", "times_rank"
    )


def videos_by_views(views: DataFrame, ascending: bool = False) -> DataFrame:
    """All rows of a views report ordered by count (descending by default),
    then id ascending."""
    times = F.col("times").asc() if ascending else F.col("times").desc()
    return views.orderBy(times, F.col("cms_id").asc())


def videos_by_traffic(traffic: DataFrame) -> DataFrame:
    """All rows of a traffic report ordered by bytes descending, id ascending."""
    return traffic.orderBy(F.col("traffics").desc(), F.col("cms_id").asc())


def city_views_ascending(counts: DataFrame) -> DataFrame:
    """Per-city counts in ascending order of count, then city, then id."""
    return counts.orderBy(F.col("times").asc(), F.col("city").asc(), F.col("cms_id").asc())


# The views count for one day, asked as SQL with the day bound as a parameter.
VIDEO_VIEWS_QUERY = """
SELECT day, cms_id, count(1) AS times
FROM {view}
WHERE day = :day AND cms_type = :cms_type
GROUP BY day, cms_id
ORDER BY times DESC, cms_id ASC
"""


def video_views_sql(
    spark: SparkSession, access: DataFrame, day: str, view: str = "access_log", cms_type: str = VIDEO
) -> DataFrame:
    """Register the access table as a temporary view and count one day's
    views in SQL. The day is passed as a bound text parameter, never spliced
    into the statement, so a key such as ``n/a`` returns no rows."""
    access.createOrReplaceTempView(view)
    return spark.sql(VIDEO_VIEWS_QUERY.format(view=view), args={"day": day, "cms_type": cms_type})


def report_rows(views: DataFrame | None, traffic: DataFrame | None, city: DataFrame | None) -> DataFrame:
    """Stack the three reports into one table tagged by report name:
    ``views``, ``traffic`` and ``city_top``; absent measures are null."""
    parts = []
    def null(t):
        return F.lit(None).cast(t)

    if views is not None:
        parts.append(
            views.select(
                F.lit("views").alias("report"), "day", "cms_id", null("string").alias("city"),
                "times", null("bigint").alias("traffics"), null("int").alias("times_rank"),
            )
        )
    if traffic is not None:
        parts.append(
            traffic.select(
                F.lit("traffic").alias("report"), "day", "cms_id", null("string").alias("city"),
                null("bigint").alias("times"), "traffics", null("int").alias("times_rank"),
            )
        )
    if city is not None:
        parts.append(
            city.select(
                F.lit("city_top").alias("report"), "day", "cms_id", "city", "times",
                null("bigint").alias("traffics"), F.col("times_rank").cast("int"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


# The reports restated in portable SQL (DuckDB dialect) for cross-checking.
# ``{day}`` stands for the report day and is substituted before use.
def _parsed_sql():
    from accesslens.operators.parse import PARSED_LINES_SQL

    return PARSED_LINES_SQL


DAY_SLICE_SQL = f"SELECT url, cms_type, cms_id, traffic, ip, city, time, day FROM ({_parsed_sql()}) WHERE day = '{{day}}'"
DAY_VIDEO_SLICE_SQL = f"SELECT * FROM ({DAY_SLICE_SQL}) WHERE cms_type = 'video'"
VIDEO_VIEWS_SQL = f"SELECT day, cms_id, count(*) AS times FROM ({DAY_VIDEO_SLICE_SQL}) GROUP BY day, cms_id"
VIDEO_TRAFFIC_SQL = (
    f"SELECT day, cms_id, CAST(sum(traffic) AS BIGINT) AS traffics FROM ({DAY_VIDEO_SLICE_SQL}) GROUP BY day, cms_id"
)
CITY_VIEWS_SQL = (
    f"SELECT day, city, cms_id, count(*) AS times FROM ({DAY_VIDEO_SLICE_SQL}) GROUP BY day, city, cms_id"
)
CITY_RANK_SQL = f"""
SELECT day, city, cms_id, times,
       CAST(row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cms_id) AS INTEGER) AS times_rank
FROM ({CITY_VIEWS_SQL})
"""
CITY_TOP_VIDEOS_SQL = f"SELECT day, cms_id, city, times, times_rank FROM ({CITY_RANK_SQL}) WHERE times_rank <= 3"
CITY_TOP_CONTENT_SQL = f"""
SELECT day, cms_id, city, times, times_rank FROM (
  SELECT day, city, cms_id, times,
         CAST(row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cms_id) AS INTEGER) AS times_rank
  FROM (SELECT day, city, cms_id, count(*) AS times FROM ({DAY_SLICE_SQL}) GROUP BY day, city, cms_id)
) WHERE times_rank <= 3
"""
CITY_TOP_ALL_DAYS_SQL = f"""
SELECT day, cms_id, city, times, times_rank FROM (
  SELECT day, city, cms_id, times,
         CAST(row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cms_id) AS INTEGER) AS times_rank
  FROM (SELECT day, city, cms_id, count(*) AS times FROM ({_parsed_sql()})
        WHERE cms_type = 'video' GROUP BY day, city, cms_id)
) WHERE times_rank <= 3
"""
CITY_TOP_BY_TYPE_SQL = f"""
SELECT day, cms_type, city, cms_id, times, times_rank FROM (
  SELECT day, cms_type, city, cms_id, times,
         CAST(row_number() OVER (PARTITION BY day, cms_type, city ORDER BY times DESC, cms_id) AS INTEGER)
           AS times_rank
  FROM (SELECT day, cms_type, city, cms_id, count(*) AS times FROM ({_parsed_sql()})
        WHERE cms_type <> '' GROUP BY day, cms_type, city, cms_id)
) WHERE times_rank <= 3
"""
VIDEOS_BY_VIEWS_SQL = f"SELECT * FROM ({VIDEO_VIEWS_SQL}) ORDER BY times DESC, cms_id"
VIDEOS_BY_VIEWS_ASCENDING_SQL = f"SELECT * FROM ({VIDEO_VIEWS_SQL}) ORDER BY times, cms_id"
VIDEOS_BY_TRAFFIC_SQL = f"SELECT * FROM ({VIDEO_TRAFFIC_SQL}) ORDER BY traffics DESC, cms_id"
CITY_VIEWS_ASCENDING_SQL = f"SELECT * FROM ({CITY_VIEWS_SQL}) ORDER BY times, city, cms_id"
