"""The batch jobs: log to Parquet, daily reports, backfills and reloads.

Each job takes its paths, the site prefix and the range table as arguments.
``main`` exposes them as ``spark-submit`` entry points, for example::

    spark-submit -m accesslens.plans.jobs log-to-parquet LINES OUT REJECTS RANGES
    spark-submit -m accesslens.plans.jobs daily-reports LINES RANGES REPORT_ROOT DAY
"""

import argparse
import json
import re
import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.config import DAY_PATTERN, SITE_PREFIX, VIDEO
from accesslens.operators import reports
from accesslens.operators.parse import accepted_lines, parse_access_log, reject_malformed_lines
from accesslens.functions.serverlog import tab_separated
from accesslens.schema import LOG_LINES, REJECTS
from accesslens.sources.text_logs import scan_log_text
from accesslens.sources.stored import (
    access_tables, read_stored_day, replace_access_day, require_day, write_access_table)


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw log lines with the fixed line schema: a Parquet table of
    delivered lines, or a folder of text files. Lines of text files are not
    numbered, which would need a shuffle and which no job uses."""
    if fmt == "text":
        return scan_log_text(spark, path).select(
            "file_name", F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("timestamp_ntz").alias("arrived"), "value"
        ).select(*LOG_LINES.fieldNames())
    return spark.read.schema(LOG_LINES).parquet(path)


def log_to_parquet(
    lines: DataFrame,
    ranges: DataFrame,
    output: str,
    rejects_output: str,
    prefix: str = SITE_PREFIX,
    mode: str = "errorifexists",
) -> None:
    """Parse raw lines, locate them and store the access table partitioned by
    day; store rejected lines with their reason beside it.

    Nothing is written if one of the locations already holds data, unless ``mode``
    is ``overwrite``. The range table is validated first. The two outputs are
    two passes over the input: the reject pass needs no city lookup, and
    re-reading the lines costs less than caching a full copy of them.
    """
    if mode == "errorifexists":
        access_tables(lines.sparkSession, rejects_output).require_new()
    access = parse_access_log(lines, ranges, prefix)
    write_access_table(access, output, mode)
    reject_malformed_lines(lines, prefix).select(*REJECTS.fieldNames()).write.mode(mode).parquet(rejects_output)


def day_video_slice(lines: DataFrame, ranges: DataFrame, day: str, prefix: str = SITE_PREFIX) -> DataFrame:
    """One day's parsed video requests; lines of other days are dropped by a
    cheap text test before parsing."""
    access = parse_access_log(lines, ranges, prefix, day=day)
    return access.where(F.col("cms_type") == F.lit(VIDEO))


def build_reports(slice_: DataFrame):
    """The three reports of a day slice: views, traffic and city top 3."""
    return reports.video_views(slice_), reports.video_traffic(slice_), reports.city_top(slice_)


def city_video_totals(slice_: DataFrame) -> DataFrame:
    """Requests and bytes per (day, city, video): one row per group instead
    of one per request. All three reports are sums or ranks over it."""
    return slice_.groupBy("day", "city", "cms_id").agg(
        F.count(F.lit(1)).alias("times"), F.sum("traffic").alias("traffics")
    )


def reports_from_totals(totals: DataFrame, k: int = reports.TOP_K):
    """Views, traffic and city top ``k`` from per-(day, city, video) totals."""
    per_video = totals.groupBy("day", "cms_id").agg(F.sum("times").alias("times"), F.sum("traffics").alias("traffics"))
    city = reports.top_per_group(totals.select("day", "city", "cms_id", "times"), ("day", "city"), k).select(
        "day", "cms_id", "city", "times", "times_rank"
    )
    return per_video.select("day", "cms_id", "times"), per_video.select("day", "cms_id", "traffics"), city


def daily_reports(
    lines: DataFrame, ranges: DataFrame, day: str, store, prefix: str = SITE_PREFIX
) -> DataFrame:
    """Build day ``day``'s three reports from raw lines and replace that day
    in the report store (file or JDBC). Returns the rows now stored for the
    day.

    The day's video slice is parsed once and reduced to per-(city, video)
    totals; only those totals (bounded by cities x videos, not by requests)
    are kept for the three reports, and released at the end."""
    require_day(day)
    totals = city_video_totals(day_video_slice(lines, ranges, day, prefix)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        views, traffic, city = reports_from_totals(totals)
        store.replace_days([day], views, traffic, city)
    finally:
        totals.unpersist()
    return store.rows().where(F.col("day") == F.lit(day))


def replace_report_day(lines: DataFrame, ranges: DataFrame, day: str, store, prefix: str = SITE_PREFIX) -> DataFrame:
    """Reload one day into the report store and return the stores' full
    content afterwards."""
    daily_reports(lines, ranges, day, store, prefix)
    return store.rows()


def backfill_reports(lines: DataFrame, ranges: DataFrame, store, prefix: str = SITE_PREFIX):
    """Rebuild the three reports for every eight-digit day in the parsed
    log, all days in one pass (grouping by day), and replace those days.

    The day keys come from a parse without the city lookup (one row per
    key); the reports from per-(day, city, video) totals, which are kept
    while the three tables are written. Returns ``(loaded_days,
    skipped_day_keys)``.
    """
    keys = [r[0] for r in accepted_lines(lines, prefix).select("day").distinct().collect()]
    days = sorted(k for k in keys if re.fullmatch(DAY_PATTERN.strip("^$"), k))
    skipped = sorted(k for k in keys if not re.fullmatch(DAY_PATTERN.strip("^$"), k))
    if not days:
        return days, skipped
    videos = parse_access_log(lines, ranges, prefix).where(
        F.col("day").isin(days) & (F.col("cms_type") == F.lit(VIDEO))
    )
    totals = city_video_totals(videos).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.replace_days(days, *reports_from_totals(totals))
    finally:
        totals.unpersist()
    return days, skipped


def stored_day_reports(spark: SparkSession, table: str, day: str) -> DataFrame:
    """The three reports of one day, from the stored access table; only that
    day's partition is read."""
    slice_ = read_stored_day(spark, table, day).where(F.col("cms_type") == F.lit(VIDEO))
    return reports.report_rows(*build_reports(slice_))


def reload_access_day(lines: DataFrame, ranges: DataFrame, table: str, day: str, prefix: str = SITE_PREFIX) -> None:
    """Replace one day of the stored access table with a fresh parse of that
    day's lines; other days are not touched."""
    require_day(day)
    replace_access_day(parse_access_log(lines, ranges, prefix, day=day), table, day)


def clean_server_log(raw: DataFrame, output: str, site: str = SITE_PREFIX) -> None:
    """Write a web server's log lines (``value``) as text under ``output``: cleaned
    ones to ``kind=clean``, which ``log_to_parquet`` reads, and all others unchanged
    to ``kind=rejected``. One pass; fails if ``output`` exists."""
    clean = tab_separated(F.col("value"), site)
    raw.select(F.coalesce(clean, "value").alias("value"), F.when(clean.isNull(), "rejected").otherwise("clean").alias("kind")).write.partitionBy(
        "kind").text(output)


def _usage(parser: argparse.ArgumentParser, message: str) -> None:
    parser.print_usage(sys.stderr)
    raise SystemExit(f"error: {message}")


def main(argv=None) -> None:
    from accesslens.session import build_session
    from accesslens.sources.jdbc import JdbcReportStore
    from accesslens.sources.report_store import FileReportStore

    parser = argparse.ArgumentParser(prog="accesslens.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    p1 = sub.add_parser("log-to-parquet")
    p1.add_argument("lines")
    p1.add_argument("output")
    p1.add_argument("rejects")
    p1.add_argument("ranges")
    p1.add_argument("--format", default="parquet", choices=["parquet", "text"])
    p1.add_argument("--prefix", default=SITE_PREFIX)
    p1.add_argument("--overwrite", action="store_true")
    p2 = sub.add_parser("daily-reports")
    p2.add_argument("lines")
    p2.add_argument("ranges")
    p2.add_argument("reports", help="folder of the report tables, or a database address that starts with jdbc:")
    p2.add_argument("day")
    p2.add_argument("--format", default="parquet", choices=["parquet", "text"])
    p2.add_argument("--prefix", default=SITE_PREFIX)
    p2.add_argument("--database-options", metavar="FILE", help=(
        'JSON for a database: {"properties": {"driver": ..., "user": ..., "password": ...}, '
        '"tables": {"views": ..., "traffic": ..., "city_top": ...}, "columns": {"cms_id": "cmsId"}}'))
    args = parser.parse_args(argv)
    if args.job == "daily-reports":
        try:
            require_day(args.day)
        except ValueError as error:
            _usage(parser, str(error))
        if args.reports.startswith("jdbc:") and not args.database_options:
            _usage(parser, "a database needs --database-options")
    spark = build_session(f"accesslens-{args.job}")
    ranges = spark.read.parquet(args.ranges)
    lines = read_lines(spark, args.lines, args.format)
    if args.job == "log-to-parquet":
        log_to_parquet(lines, ranges, args.output, args.rejects, args.prefix, "overwrite" if args.overwrite else "errorifexists")
    else:
        if args.reports.startswith("jdbc:"):
            with open(args.database_options, encoding="utf-8") as options:
                store = JdbcReportStore(spark, args.reports, **json.load(options))
        else:
            store = FileReportStore(spark, args.reports)
        daily_reports(lines, ranges, args.day, store, args.prefix)


if __name__ == "__main__":
    main()
