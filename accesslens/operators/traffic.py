"""Traffic analytics over the parsed access table.

Counts with a distinct part are computed in two steps (group by the full key
first, then by the report key) instead of ``countDistinct`` next to other
aggregates, which would expand every row once per distinct aggregate. Day
totals come from a separate aggregate joined back on the day, so no window
ever holds all addresses of a day in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.config import UNKNOWN_CITY, VIDEO
from accesslens.functions import is_wall_clock



def daily_content_mix(access: DataFrame) -> DataFrame:
    """Per day and content type: requests, bytes and distinct content ids."""
    per_id = access.groupBy("day", "cms_type", "cms_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("traffic").alias("t")
    )
    return per_id.groupBy("day", "cms_type").agg(
        F.sum("n").alias("requests"), F.sum("t").alias("traffic"), F.count(F.lit(1)).alias("distinct_ids")
    )


def hourly_requests(access: DataFrame) -> DataFrame:
    """Requests and bytes per hour (``yyyy-MM-dd HH``) and content type, over
    rows whose time is a well-formed wall-clock time."""
    timed = access.where(is_wall_clock(F.col("time")))
    return timed.groupBy(F.substring("time", 1, 13).alias("hour"), "cms_type").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("traffic").alias("traffic")
    )


def city_daily_traffic(access: DataFrame) -> DataFrame:
    """Per day and city: requests, bytes and the city's share of the day's
    bytes (null when the day served no bytes)."""
    per_city = access.groupBy("day", "city").agg(F.count(F.lit(1)).alias("requests"), F.sum("traffic").alias("traffic"))
    day_total = F.sum("traffic").over(Window.partitionBy("day"))
    return per_city.withColumn(
        "traffic_share",
        F.when(day_total != 0, F.col("traffic").cast("double") / day_total.cast("double")),
    )


def unknown_ip_share(access: DataFrame, unknown: str = UNKNOWN_CITY) -> DataFrame:
    """Per day: requests, those with no city, and their share."""
    per_day = access.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("city") == F.lit(unknown), F.lit(1))).alias("unknown"),
    )
    return per_day.withColumn("unknown_share", F.col("unknown").cast("double") / F.col("requests"))


def top_ips_by_requests(access: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` addresses with the most requests (ties by address
    text), with their city and bytes. The rank filter becomes a group limit
    applied before the shuffle, so only ``k`` rows per day and task move."""
    per_ip = access.groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("traffic").alias("traffic"), F.max("city").alias("city")
    )
    order = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("ip").asc())
    ranked = per_ip.withColumn("ip_rank", F.row_number().over(order)).where(F.col("ip_rank") <= F.lit(k))
    return ranked.select("day", "ip_rank", "ip", "city", "requests", "traffic")


def heavy_ips(access: DataFrame, min_share_percent: int = 1, parts: int = 64) -> DataFrame:
    """Addresses whose requests are at least ``min_share_percent`` percent (1 to 100)
    of their day's rows: requests, share, distinct content keys and bytes.

    A day's addresses are dealt into ``parts``. No more than 100 / ``min_share_percent``
    addresses can be heavy, so that many of the busiest of each part are enough. They
    carry the part's total along, which saves a second pass over the log.
    """
    per_key = access.groupBy("day", "ip", "cms_type", "cms_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("traffic").alias("t")
    )
    per_ip = per_key.groupBy("day", "ip").agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("distinct_ids"), F.sum("t").alias("traffic")
    ).withColumn("part", F.pmod(F.xxhash64("ip"), F.lit(parts)))
    part = Window.partitionBy("day", "part")
    busiest = per_ip.withColumn("part_rows", F.sum("requests").over(part)).withColumn(
        "turn", F.row_number().over(part.orderBy(F.col("requests").desc(), "ip"))
    ).where(F.col("turn") <= F.lit(100 // min_share_percent))
    day_rows = F.sum(F.when(F.col("turn") == 1, F.col("part_rows"))).over(Window.partitionBy("day"))
    heavy = busiest.withColumn("day_rows", day_rows).where(F.col("requests") * 100 >= F.col("day_rows") * min_share_percent)
    return heavy.select(
        "day", "ip", "requests", "distinct_ids", "traffic",
        (F.col("requests").cast("double") / F.col("day_rows")).alias("share"),
    )


def distinct_visitors_per_video(access: DataFrame, cms_type: str = VIDEO) -> DataFrame:
    """Per day and video: requests and distinct client address texts."""
    videos = access.where(F.col("cms_type") == F.lit(cms_type))
    per_ip = videos.groupBy("day", "cms_id", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy("day", "cms_id").agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("visitors"))


def traffic_percentiles(access: DataFrame, percents: tuple = (50, 95, 99), bucket_bytes: int = 1 << 16) -> DataFrame:
    """Exact nearest-rank percentiles of bytes per request by content type.

    The p-th percentile of n sorted values is the value at 1-based position
    ceil(p*n/100). Rows are first reduced to a histogram of (type, bytes)
    counts. Its values are cut into buckets of ``bucket_bytes``: a running count
    over the buckets of a type, and one over the values of each bucket, locate
    every position without sorting all values of a type in one task.
    """
    hist = access.groupBy("cms_type", "traffic").agg(F.count(F.lit(1)).alias("c")).withColumn(
        "bucket", F.floor(F.col("traffic") / F.lit(bucket_bytes)))
    upto = (Window.unboundedPreceding, Window.currentRow)
    by_type = Window.partitionBy("cms_type")
    buckets = hist.groupBy("cms_type", "bucket").agg(F.sum("c").alias("in_bucket")).select(
        "cms_type", "bucket", F.sum("in_bucket").over(by_type).alias("n"),
        (F.sum("in_bucket").over(by_type.orderBy("bucket").rowsBetween(*upto)) - F.col("in_bucket")).alias("below"))
    in_bucket = Window.partitionBy("cms_type", "bucket").orderBy("traffic").rowsBetween(*upto)
    cum = hist.join(buckets, ["cms_type", "bucket"]).select(
        "cms_type", "traffic", "n", (F.col("below") + F.sum("c").over(in_bucket)).alias("cum"))
    picks = [
        F.min(F.when(F.col("cum") >= F.expr(f"(n * {p} + 99) div 100"), F.col("traffic"))).alias(f"p{p}")
        for p in percents
    ]
    return cum.groupBy("cms_type").agg(F.max("n").alias("n"), *picks, F.max("traffic").alias("max_traffic"))


def _sql_parsed():
    from accesslens.operators.parse import PARSED_LINES_SQL

    return f"({PARSED_LINES_SQL})"


# The analytics restated in portable SQL (DuckDB dialect) for cross-checking.
DAILY_CONTENT_MIX_SQL = f"""
SELECT day, cms_type, count(*) AS requests, CAST(sum(traffic) AS BIGINT) AS traffic,
       count(DISTINCT cms_id) AS distinct_ids
FROM {_sql_parsed()} GROUP BY day, cms_type
"""
HOURLY_REQUESTS_SQL = f"""
SELECT substr(time, 1, 13) AS hour, cms_type, count(*) AS requests, CAST(sum(traffic) AS BIGINT) AS traffic
FROM {_sql_parsed()}
WHERE regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
GROUP BY 1, 2
"""
CITY_DAILY_TRAFFIC_SQL = f"""
SELECT day, city, requests, traffic,
       CASE WHEN sum(traffic) OVER (PARTITION BY day) <> 0
            THEN traffic / sum(traffic) OVER (PARTITION BY day) END AS traffic_share
FROM (SELECT day, city, count(*) AS requests, CAST(sum(traffic) AS BIGINT) AS traffic
      FROM {_sql_parsed()} GROUP BY day, city)
"""
UNKNOWN_IP_SHARE_SQL = f"""
SELECT day, count(*) AS requests, count(*) FILTER (WHERE city = 'unknown') AS unknown,
       (count(*) FILTER (WHERE city = 'unknown'))::DOUBLE / count(*) AS unknown_share
FROM {_sql_parsed()} GROUP BY day
"""
TOP_IPS_SQL = f"""
SELECT day, ip_rank, ip, city, requests, traffic FROM (
  SELECT day, ip, max(city) AS city, count(*) AS requests, CAST(sum(traffic) AS BIGINT) AS traffic,
         CAST(row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, ip) AS INTEGER) AS ip_rank
  FROM {_sql_parsed()} GROUP BY day, ip
) WHERE ip_rank <= 10
"""
HEAVY_IPS_SQL = f"""
WITH p AS (SELECT * FROM {_sql_parsed()}),
per_ip AS (
  SELECT day, ip, count(*) AS requests, count(DISTINCT (cms_type, cms_id)) AS distinct_ids,
         CAST(sum(traffic) AS BIGINT) AS traffic
  FROM p GROUP BY day, ip
), totals AS (SELECT day, count(*) AS day_rows FROM p GROUP BY day)
SELECT day, ip, requests, distinct_ids, traffic, requests::DOUBLE / day_rows AS share
FROM per_ip JOIN totals USING (day) WHERE requests * 100 >= day_rows
"""
DISTINCT_VISITORS_SQL = f"""
SELECT day, cms_id, count(*) AS requests, count(DISTINCT ip) AS visitors
FROM {_sql_parsed()} WHERE cms_type = 'video' GROUP BY day, cms_id
"""
TRAFFIC_PERCENTILES_SQL = f"""
WITH r AS (
  SELECT cms_type, traffic, row_number() OVER (PARTITION BY cms_type ORDER BY traffic) AS pos,
         count(*) OVER (PARTITION BY cms_type) AS n
  FROM {_sql_parsed()}
)
SELECT cms_type, max(n) AS n,
       max(traffic) FILTER (WHERE pos = (n * 50 + 99) // 100) AS p50,
       max(traffic) FILTER (WHERE pos = (n * 95 + 99) // 100) AS p95,
       max(traffic) FILTER (WHERE pos = (n * 99 + 99) // 100) AS p99,
       max(traffic) AS max_traffic
FROM r GROUP BY cms_type
"""
