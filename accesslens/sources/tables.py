"""Read the project's Parquet tables with fixed schemas (no inference)."""

from pyspark.sql import DataFrame, SparkSession

from accesslens import schema

KNOWN_SCHEMAS = {
    "access_lines": schema.LOG_LINES,
    "access_history": schema.ACCESS,
    "learner_requests": schema.LEARNER_REQUESTS,
    "ip_ranges": schema.IP_RANGES,
    "day_video_access_stat": schema.VIDEO_VIEWS,
    "day_video_traffic_stat": schema.VIDEO_TRAFFIC,
    "day_city_video_stat": schema.CITY_TOP,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table ``<folder>/<name>.parquet``, read with its known schema when it
    has one so that column types never depend on the files."""
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_lines")


def ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ip_ranges")


def access_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_history")
