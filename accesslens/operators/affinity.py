"""Videos watched together: co-visit pair counts and related-video lists.

A visit is one address on one day. Counting, for each pair of videos, the
visits that requested both needs the pairs inside each visit, and a crawler's
visit can hold thousands of videos. Two measures keep this bounded:

* a video in fewer than ``min_together`` visits cannot reach the threshold,
  so it is dropped before pairing;
* each visit's videos are numbered in id order and cut into blocks of
  ``block_size``; block pairs (i, j), i <= j, become separate join keys, so
  no task ever pairs more than ``block_size`` x ``block_size`` members, and
  the pairs of a large visit spread over many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.config import VIDEO

BLOCK_SIZE = 256


def visit_videos(access: DataFrame, cms_type: str = VIDEO) -> DataFrame:
    """Distinct (day, ip, cms_id) of one content type: who watched what."""
    return access.where(F.col("cms_type") == F.lit(cms_type)).select("day", "ip", "cms_id").distinct()


def co_visit_counts(
    visits: DataFrame, min_together: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """``video_a < video_b, together, visits_a, visits_b`` for pairs seen in
    at least ``min_together`` visits."""
    per_video = visits.groupBy("cms_id").agg(F.count(F.lit(1)).alias("_visits"))
    frequent = per_video.where(F.col("_visits") >= F.lit(min_together))
    members = visits.join(frequent.select("cms_id"), "cms_id", "left_semi")
    together = _pairs_in_visits(members, block_size).groupBy("video_a", "video_b").agg(F.count(F.lit(1)).alias("together"))
    strong = together.where(F.col("together") >= F.lit(min_together))
    counts_a = per_video.select(F.col("cms_id").alias("video_a"), F.col("_visits").alias("visits_a"))
    counts_b = per_video.select(F.col("cms_id").alias("video_b"), F.col("_visits").alias("visits_b"))
    return strong.join(counts_a, "video_a").join(counts_b, "video_b").select(
        "video_a", "video_b", "together", "visits_a", "visits_b"
    )


def _pairs_in_visits(members: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``video_a < video_b`` once for each visit that holds both. A column
    ``weight`` of the members comes along as ``weight_a`` and ``weight_b``."""
    extra = [c for c in ("weight",) if c in members.columns]
    in_visit = Window.partitionBy("day", "ip").orderBy("cms_id")
    numbered = members.select(
        "day", "ip", "cms_id", *extra,
        F.floor((F.row_number().over(in_visit) - 1) / F.lit(block_size)).alias("_blk"),
        F.floor((F.count(F.lit(1)).over(Window.partitionBy("day", "ip")) - 1) / F.lit(block_size)).alias("_last"),
    )
    left = numbered.select(
        "day", "ip", F.col("_blk").alias("_i"),
        F.explode(F.sequence(F.col("_blk"), F.col("_last"))).alias("_j"), F.col("cms_id").alias("video_a"),
        *[F.col(c).alias(f"{c}_a") for c in extra],
    )
    right = numbered.select(
        "day", "ip", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blk"))).alias("_i"),
        F.col("_blk").alias("_j"), F.col("cms_id").alias("video_b"), *[F.col(c).alias(f"{c}_b") for c in extra],
    )
    return left.join(right, ["day", "ip", "_i", "_j"]).where(F.col("video_a") < F.col("video_b"))


def co_viewed_videos(access: DataFrame, min_together: int = 5) -> DataFrame:
    """Pairs of videos requested in the same visit at least ``min_together``
    times, with each video's visit count."""
    return co_visit_counts(visit_videos(access), min_together)


def related_video_recommendations(access: DataFrame, k: int = 10, cms_type: str = VIDEO) -> DataFrame:
    """For each video that shares a visit with another, up to ``k`` such videos.

    A video is a vector over visits whose entries are ln(1 + requests), so that
    repeated requests count, but less and less. ``score`` is the cosine of two
    vectors and ``together`` the number of visits with both. Rare pairs are kept:
    for most videos they are all there is."""
    counts = access.where(F.col("cms_type") == F.lit(cms_type)).groupBy("day", "ip", "cms_id").agg(
        F.log1p(F.count(F.lit(1))).alias("weight"))
    length = counts.groupBy("cms_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_length"))
    unit = counts.join(length, "cms_id").withColumn("weight", F.col("weight") / F.col("_length"))
    pairs = _pairs_in_visits(unit).groupBy("video_a", "video_b").agg(
        F.count(F.lit(1)).alias("together"), F.round(F.sum(F.col("weight_a") * F.col("weight_b")), 12).alias("score"))
    sides = F.array(F.struct(F.col("video_a").alias("cms_id"), F.col("video_b").alias("related_id")),
                    F.struct(F.col("video_b").alias("cms_id"), F.col("video_a").alias("related_id")))
    both_ways = pairs.select("together", "score", F.inline(sides))
    order = Window.partitionBy("cms_id").orderBy(F.col("score").desc(), F.col("together").desc(), "related_id")
    ranked = both_ways.withColumn("rec_rank", F.row_number().over(order))
    return ranked.where(F.col("rec_rank") <= F.lit(k)).select("cms_id", "rec_rank", "related_id", "score", "together")


def _parsed_sql():
    from accesslens.operators.parse import PARSED_LINES_SQL

    return PARSED_LINES_SQL


# Co-visits restated in portable SQL (DuckDB dialect), pairing visits directly.
CO_VIEWED_VIDEOS_SQL = f"""
WITH v AS (SELECT DISTINCT day, ip, cms_id FROM ({_parsed_sql()}) WHERE cms_type = 'video'),
c AS (SELECT cms_id, count(*) AS visits FROM v GROUP BY cms_id),
p AS (SELECT a.cms_id AS video_a, b.cms_id AS video_b, count(*) AS together
      FROM v a JOIN v b ON a.day = b.day AND a.ip = b.ip AND a.cms_id < b.cms_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT video_a, video_b, together, ca.visits AS visits_a, cb.visits AS visits_b
FROM p JOIN c ca ON ca.cms_id = p.video_a JOIN c cb ON cb.cms_id = p.video_b
"""
