"""Day slices of the access table. Comparisons are exact text comparisons, so
odd day keys never raise and content types keep their case."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.config import VIDEO


def filter_day(access: DataFrame, day: str) -> DataFrame:
    """One day's requests of every content type."""
    return access.where(F.col("day") == F.lit(day))


def filter_day_video(access: DataFrame, day: str, cms_type: str = VIDEO) -> DataFrame:
    """One day's requests of one content type (``video`` by default), the
    slice every daily report starts from."""
    return access.where((F.col("day") == F.lit(day)) & (F.col("cms_type") == F.lit(cms_type)))
