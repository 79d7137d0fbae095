"""Client sessions: a request more than ``gap`` seconds after the previous
request of the same address starts a new session.

A window over all requests of an address would put them into one task, and a
crawler can hold a large share of the log. Requests are therefore summed up by
address and time chunk first. A chunk is never longer than the gap, so all requests
in it belong to one session, and sessions are found from the first and last second of
each chunk: one row per chunk, not per request. A session can span any number of
chunks and days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.config import VIDEO
from accesslens.functions import is_wall_clock, wall_clock_instant

GAP_SECONDS = 1800
CHUNK_SECONDS = 900


def session_rows(access: DataFrame, gap: int = GAP_SECONDS, chunk: int = CHUNK_SECONDS) -> DataFrame:
    """Timed rows of the access table with ``_ts`` (epoch seconds of the
    wall-clock time), ``_chunk`` and ``_sst``: the epoch second at which the
    row's session starts. Rows without a well-formed time are left out."""
    timed = access.where(is_wall_clock(F.col("time"))).withColumn(
        "_ts", F.unix_seconds(wall_clock_instant(F.col("time")))
    ).where(F.col("_ts").isNotNull())
    rows = timed.withColumn("_chunk", F.floor(F.col("_ts") / F.lit(max(1, min(chunk, gap)))))
    by_chunk = Window.partitionBy("ip").orderBy("_chunk")
    chunks = rows.groupBy("ip", "_chunk").agg(F.min("_ts").alias("_first"), F.max("_ts").alias("_last"))
    previous = F.lag("_last").over(by_chunk)
    starts = chunks.withColumn("_start", F.when(previous.isNull() | (F.col("_first") - previous > F.lit(gap)), F.col("_first")))
    session = starts.select("ip", "_chunk", F.max("_start").over(by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_sst"))
    return rows.join(session, ["ip", "_chunk"])


def sessionize_visits(
    access: DataFrame, gap: int = GAP_SECONDS, chunk: int = CHUNK_SECONDS, cms_type: str = VIDEO
) -> DataFrame:
    """One row per session: address, first and last time text, requests,
    distinct videos and bytes."""
    rows = session_rows(access, gap, chunk).withColumn(
        "_vid", F.when(F.col("cms_type") == F.lit(cms_type), F.col("cms_id"))
    )
    per_video = rows.groupBy("ip", "_sst", "_vid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("traffic").alias("t"), F.min("time").alias("t0"), F.max("time").alias("t1")
    )
    return per_video.groupBy("ip", "_sst").agg(
        F.min("t0").alias("session_start"),
        F.max("t1").alias("session_end"),
        F.sum("n").alias("requests"),
        F.count("_vid").alias("videos"),
        F.sum("t").alias("traffic"),
    ).drop("_sst")


def transition_edges(
    access: DataFrame, gap: int = GAP_SECONDS, chunk: int = CHUNK_SECONDS, cms_type: str = VIDEO
) -> DataFrame:
    """Weighted edges ``src -> dst`` between consecutive different videos of
    a session (ordered by time, then id), ``weight`` = number of such steps.

    The predecessor of a chunk's first video is the last video of the
    address's previous chunk that has videos, kept only when both belong to
    the same session.
    """
    rows = session_rows(access, gap, chunk).where(F.col("cms_type") == F.lit(cms_type))
    order = Window.partitionBy("ip", "_chunk").orderBy("_ts", "cms_id")
    rows = rows.select(
        "ip", "_chunk", "_ts", "_sst", "cms_id",
        F.lag("cms_id").over(order).alias("_pv"), F.lag("_sst").over(order).alias("_ps"),
    )
    key = F.struct("_ts", "cms_id")
    last = rows.groupBy("ip", "_chunk").agg(
        F.max_by("cms_id", key).alias("_lv"), F.max_by("_sst", key).alias("_ls")
    )
    by_chunk = Window.partitionBy("ip").orderBy("_chunk")
    carry = last.select(
        "ip", "_chunk", F.lag("_lv").over(by_chunk).alias("_cv"), F.lag("_ls").over(by_chunk).alias("_cs")
    )
    linked = rows.join(carry, ["ip", "_chunk"])
    src = F.when(F.col("_pv").isNotNull(), F.col("_pv")).otherwise(F.col("_cv"))
    src_session = F.when(F.col("_pv").isNotNull(), F.col("_ps")).otherwise(F.col("_cs"))
    steps = linked.where((src_session == F.col("_sst")) & (src != F.col("cms_id")))
    return steps.groupBy(src.alias("src"), F.col("cms_id").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


# Sessions restated in portable SQL (DuckDB dialect), one window per address.
def _parsed_sql():
    from accesslens.operators.parse import PARSED_LINES_SQL

    return PARSED_LINES_SQL


SESSIONIZE_VISITS_SQL = f"""
WITH t AS (
  SELECT ip, time, cms_type, cms_id, traffic, epoch(strptime(time, '%Y-%m-%d %H:%M:%S')) AS ts
  FROM ({_parsed_sql()})
  WHERE regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END AS s
  FROM t WINDOW w AS (PARTITION BY ip ORDER BY ts)
), n AS (
  SELECT *, sum(s) OVER (PARTITION BY ip ORDER BY ts, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT ip, min(time) AS session_start, max(time) AS session_end, count(*) AS requests,
       count(DISTINCT CASE WHEN cms_type = 'video' THEN cms_id END) AS videos,
       CAST(sum(traffic) AS BIGINT) AS traffic
FROM n GROUP BY ip, sid
"""
