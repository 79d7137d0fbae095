"""Streaming log jobs.

Lines are read with ``readStream`` from a folder the collector appends files
to (fixed schema, oldest files first). Progress and operator state are kept
in a checkpoint folder on shared storage, so a stopped job resumes where it
left off.

Two sink styles are used:

* the access table and rejects go to Spark's file sink, which commits each
  micro-batch exactly once through its metadata log;
* running aggregates (views per day, per-city counts, reject counts) run in
  update mode, and each micro-batch's changed rows are written to a folder
  named after the batch id. A replayed batch rewrites its own folder, so a
  restart never counts twice; readers take the newest row per key
  (merge on read).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.config import SITE_PREFIX, TOP_K, VIDEO
from accesslens.functions import instant_to_wall_clock, is_wall_clock, wall_clock_instant
from accesslens.operators.geo import build_range_index, locate
from accesslens.operators.parse import classify_lines
from accesslens.schema import ACCESS_COLUMNS, LOG_LINES
from accesslens.sources.stored import append_load


def log_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Log lines arriving as Parquet files in ``folder``."""
    return spark.readStream.schema(LOG_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def parse_stream(lines: DataFrame, ranges: DataFrame, prefix: str = SITE_PREFIX, keep: tuple = (), city: bool = True) -> DataFrame:
    """The access table over a stream of lines. The range table is validated
    and sized once, then joined to every micro-batch as a static side. Without
    ``city`` it is only validated, and the column is left out."""
    index = build_range_index(ranges)
    accepted = classify_lines(lines, prefix).where(F.col("reason").isNull())
    if not city:
        return accepted.select(*[c for c in ACCESS_COLUMNS if c != "city"], *keep)
    located = locate(accepted, ranges, validate=False, index=index)
    city = F.coalesce(F.col("_range_city"), F.lit("unknown")).alias("city")
    return located.select(*[city if c == "city" else F.col(c) for c in ACCESS_COLUMNS], *keep)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _upsert_by_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(root, batch_id))

    return write


def latest_rows(spark: SparkSession, root: str, keys: list, schema: str) -> DataFrame:
    """Newest version of each key among the batch folders under ``root``."""
    versions = spark.read.schema(f"{schema}, batch_id long").parquet(root)
    values = [c.split()[0] for c in schema.split(",") if c.split()[0] not in keys]
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def start_ingest(lines: DataFrame, ranges: DataFrame, access_path: str, rejects_path: str, checkpoint: str,
                 prefix: str = SITE_PREFIX, trigger: dict | None = None):
    """Append parsed lines to the access table (partitioned by day) and
    rejected lines with their reason to a side table. Returns both queries."""
    trigger = trigger or {"availableNow": True}
    access = parse_stream(lines, ranges, prefix)

    def add(batch: DataFrame, batch_id: int) -> None:
        append_load(batch, access_path, checkpoint, batch_id)  # a replayed batch adds nothing

    q1 = access.writeStream.foreachBatch(add).option("checkpointLocation", f"{checkpoint}/access").trigger(**trigger).start()
    rejects = classify_lines(lines, prefix).where(F.col("reason").isNotNull()).select("value", "reason")
    q2 = (
        rejects.writeStream.format("parquet").option("path", rejects_path)
        .option("checkpointLocation", f"{checkpoint}/rejects").trigger(**trigger).start()
    )
    return q1, q2


def start_dedupe(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Keep the first copy to arrive of each delivery (file_name, line_no).

    Within a micro-batch the earliest copy wins; deliveries already written
    by earlier batches are dropped with an anti-join against the output,
    which is the durable memory of seen deliveries. A replayed batch
    rewrites its own folder and ignores its previous attempt.
    """
    trigger = trigger or {"availableNow": True}
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("file_name", "line_no").agg(F.min(F.struct("arrived", "value")).alias("_c"))
        fresh = first.select("file_name", "line_no", "_c.arrived", "_c.value")
        try:
            seen = (
                spark.read.schema("file_name string, line_no long, batch_id long").parquet(output)
                .where(F.col("batch_id") < F.lit(batch_id)).select("file_name", "line_no")
            )
            fresh = fresh.join(seen, ["file_name", "line_no"], "left_anti")
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
                raise
        fresh.write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_live_video_views(lines: DataFrame, ranges: DataFrame, output: str, checkpoint: str,
                           prefix: str = SITE_PREFIX, trigger: dict | None = None):
    """Running views and bytes per (day, video); late lines update their own
    day. Changed rows are published after each micro-batch."""
    trigger = trigger or {"availableNow": True}
    videos = parse_stream(lines, ranges, prefix, city=False).where(F.col("cms_type") == F.lit(VIDEO))
    totals = videos.groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times"), F.sum("traffic").alias("traffics"))
    return (
        totals.writeStream.outputMode("update").foreachBatch(_upsert_by_batch(output))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def read_live_video_views(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, ["day", "cms_id"], "day string, cms_id long, times long, traffics long")


def start_city_top_videos(lines: DataFrame, ranges: DataFrame, output: str, checkpoint: str, k: int = TOP_K,
                          prefix: str = SITE_PREFIX, trigger: dict | None = None):
    """Per-city top ``k`` videos of every day, restated after each batch for
    the days the batch touched, from all counts seen so far."""
    trigger = trigger or {"availableNow": True}
    spark = lines.sparkSession
    counts_root, top_root = f"{output}/counts", f"{output}/top"
    videos = parse_stream(lines, ranges, prefix).where(F.col("cms_type") == F.lit(VIDEO))
    counts = videos.groupBy("day", "city", "cms_id").agg(F.count(F.lit(1)).alias("times"))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = _batch_folder(counts_root, batch_id)
        batch.write.mode("overwrite").parquet(changed)
        days = spark.read.schema("day string").parquet(changed).distinct()  # the batch itself would be computed again
        current = latest_rows(spark, counts_root, ["day", "city", "cms_id"], "day string, city string, cms_id long, times long")
        current = current.join(days, "day", "left_semi")
        order = Window.partitionBy("day", "city").orderBy(F.col("times").desc(), F.col("cms_id").asc())
        top = current.withColumn("times_rank", F.row_number().over(order)).where(F.col("times_rank") <= F.lit(k))
        top.select("day", "cms_id", "city", "times", "times_rank").write.mode("overwrite").parquet(
            _batch_folder(top_root, batch_id)
        )

    return (
        counts.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def read_city_top_videos(spark: SparkSession, output: str) -> DataFrame:
    """For each day, the rows of the latest batch that restated it."""
    tops = spark.read.schema(
        "day string, cms_id long, city string, times long, times_rank int, batch_id long"
    ).parquet(f"{output}/top")
    newest = tops.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return tops.join(newest, ["day", "batch_id"], "left_semi").drop("batch_id")


def start_reject_monitor(lines: DataFrame, output: str, checkpoint: str, prefix: str = SITE_PREFIX,
                         trigger: dict | None = None):
    """Running counts of lines per arrival hour and outcome (a reject reason,
    or ``accepted``), published after each batch."""
    trigger = trigger or {"availableNow": True}
    outcome = F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome")
    counts = classify_lines(lines, prefix).groupBy(
        F.date_trunc("hour", F.col("arrived")).alias("arrival_hour"), outcome
    ).agg(F.count(F.lit(1)).alias("lines"))
    return (
        counts.writeStream.outputMode("update").foreachBatch(_upsert_by_batch(output))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def read_reject_monitor(spark: SparkSession, output: str) -> DataFrame:
    counts = latest_rows(spark, output, ["arrival_hour", "outcome"], "arrival_hour timestamp_ntz, outcome string, lines long")
    total = F.sum("lines").over(Window.partitionBy("arrival_hour"))
    shared = counts.withColumn("total", total)
    return shared.where(F.col("outcome") != F.lit("accepted")).select(
        "arrival_hour", F.col("outcome").alias("reason"), "lines", "total",
        (F.col("lines").cast("double") / F.col("total")).alias("share"),
    )


def start_windowed_video_views(lines: DataFrame, ranges: DataFrame, output: str, checkpoint: str,
                               lateness: str = "4 days", width: str = "10 minutes",
                               prefix: str = SITE_PREFIX, trigger: dict | None = None):
    """Video requests per ten-minute window of event time. Rows later than
    ``lateness`` behind the newest event time seen may be dropped; window
    state older than that is evicted. Updated windows are published after
    each batch."""
    trigger = trigger or {"availableNow": True}
    videos = parse_stream(lines, ranges, prefix, city=False).where(
        (F.col("cms_type") == F.lit(VIDEO)) & is_wall_clock(F.col("time"))
    )
    timed = videos.withColumn("_event", wall_clock_instant(F.col("time"))).withWatermark("_event", lateness)
    counts = timed.groupBy(F.window("_event", width).alias("_w"), "cms_id").agg(F.count(F.lit(1)).alias("requests"))
    shaped = counts.select(
        instant_to_wall_clock(F.col("_w.start")).alias("window_start"),
        instant_to_wall_clock(F.col("_w.end")).alias("window_end"),
        "cms_id", "requests",
    )
    return (
        shaped.writeStream.outputMode("update").foreachBatch(_upsert_by_batch(output))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def read_windowed_video_views(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(
        spark, output, ["window_start", "cms_id"], "window_start timestamp_ntz, cms_id long, window_end timestamp_ntz, requests long"
    ).select("window_start", "window_end", "cms_id", "requests")


def start_sessions(lines: DataFrame, ranges: DataFrame, output: str, checkpoint: str, gap: int = 1800,
                   prefix: str = SITE_PREFIX, trigger: dict | None = None):
    """Client sessions (``gap`` seconds of inactivity) kept current as lines
    arrive.

    Every micro-batch stores its timed rows under ``rows/`` (the durable
    session state), then re-sessionizes the addresses it touched from all
    their rows so far and publishes their complete session list under
    ``sessions/``. Late rows therefore merge or split sessions correctly. A
    replayed batch rewrites its own folders.
    """
    from accesslens.operators.sessions import sessionize_visits

    trigger = trigger or {"availableNow": True}
    spark = lines.sparkSession
    rows_root, sessions_root = f"{output}/rows", f"{output}/sessions"
    columns = ["ip", "time", "cms_type", "cms_id", "traffic"]
    timed = parse_stream(lines, ranges, prefix).where(is_wall_clock(F.col("time"))).select(*columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = _batch_folder(rows_root, batch_id)
        batch.write.mode("overwrite").parquet(stored)
        touched = spark.read.schema("ip string").parquet(stored).distinct()  # the batch itself would be parsed again
        history = (
            spark.read.schema("ip string, time string, cms_type string, cms_id long, traffic long, batch_id long")
            .parquet(rows_root)
            .where(F.col("batch_id") <= F.lit(batch_id))
            .join(touched, "ip", "left_semi")
        )
        sessionize_visits(history, gap).write.mode("overwrite").parquet(_batch_folder(sessions_root, batch_id))

    return timed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """For each address, the session list of the latest batch that touched it."""
    sessions = spark.read.schema(
        "ip string, session_start string, session_end string, requests long, videos long, traffic long, batch_id long"
    ).parquet(f"{output}/sessions")
    newest = sessions.groupBy("ip").agg(F.max("batch_id").alias("batch_id"))
    return sessions.join(newest, ["ip", "batch_id"], "left_semi").drop("batch_id")
