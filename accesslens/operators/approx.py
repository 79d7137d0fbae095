"""Approximate analytics with bounded error and bounded memory per task.

Sketches (HyperLogLog for distinct counts, Greenwald-Khanna for quantiles)
merge across partitions, so every group costs a few kilobytes at most however
many rows it holds, and a hot group never lands whole in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.config import VIDEO



def approx_distinct_visitors(access: DataFrame, log_size: int = 13, cms_type: str = VIDEO) -> DataFrame:
    """Per day and video: exact requests and an estimate of distinct client
    addresses, never above requests. Sketches of 2^``log_size`` registers err by
    about 1 %; those of videos with few visitors hold a short list instead."""
    videos = access.where(F.col("cms_type") == F.lit(cms_type))
    agg = videos.groupBy("day", "cms_id").agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("ip"), log_size)).alias("visitors")
    )
    return agg.withColumn("visitors", F.least(F.col("visitors"), F.col("requests")))


def approx_traffic_quantiles(access: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day and content type: exact row count and p50/p95/p99 of bytes per
    request. Each value is an actual value of the group whose rank is within
    n/accuracy of the exact position."""
    agg = access.groupBy("day", "cms_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("traffic", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return agg.select("day", "cms_type", "n", *[F.get("q", i).alias(name) for i, name in enumerate(("p50", "p95", "p99"))])


def approx_heavy_videos(access: DataFrame, min_share_percent: int = 1, cms_type: str = VIDEO) -> DataFrame:
    """Per day, the videos holding at least ``min_share_percent`` percent of
    the day's video requests, with their request count.

    One pass of partial aggregation: each task keeps one counter per (day,
    video) it has seen, bounded by the catalogue size rather than the row
    count, and spills if it must. The count is exact, so the error bounds of
    a heavy-hitter sketch are met with room to spare.
    """
    videos = access.where(F.col("cms_type") == F.lit(cms_type))
    per_video = videos.groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("est_times"))
    totals = per_video.groupBy("day").agg(F.sum("est_times").alias("day_rows"))
    heavy = per_video.join(totals, "day").where(F.col("est_times") * 100 >= F.col("day_rows") * min_share_percent)
    return heavy.select("day", "cms_id", "est_times")
