"""The stored access table: Parquet folders by ``day``, changed in one step.

Read it with the functions below: they know which folders are current (see
``versions``) and keep the ``day`` key as text (``'20240510'``). A filter on
``day`` prunes folders at planning time.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.schema import ACCESS
from accesslens.sources.versions import VersionedTables

_DAY = re.compile(r"[0-9]{8}")

#: Reports read one content type of a day, and searches look for single addresses.
ACCESS_LAYOUT = {"order": {"access": ["cms_type", "cms_id"]}, "looked_up": ["ip"]}


def require_day(day: str) -> str:
    """Refuse anything but an eight-digit ``yyyyMMdd`` key before it is used
    in a path or a query."""
    if not isinstance(day, str) or not _DAY.fullmatch(day):
        raise ValueError(f"day must be eight digits yyyyMMdd, got {day!r}")
    return day


def access_tables(spark: SparkSession, path: str) -> VersionedTables:
    return VersionedTables(spark, path, {"access": ACCESS}, **ACCESS_LAYOUT)


def write_access_table(access: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the access table by day. The default mode fails when the location
    is not empty; ``overwrite`` replaces it, ``append`` adds to it."""
    table = access_tables(access.sparkSession, path)
    if mode == "errorifexists":
        table.require_new()
    table.publish({"access": table.write("access", access)}, replaced=None if mode == "overwrite" else ())


def append_load(access: DataFrame, path: str, loader: str, marker) -> None:
    """Add one load to the table, unless ``loader`` has published ``marker`` or a
    later one before."""
    table = access_tables(access.sparkSession, path)
    last = table.loaded(loader)
    if last is None or last < marker:
        table.publish({"access": table.write("access", access)}, load=(loader, marker))


def read_access_table(spark: SparkSession, path: str) -> DataFrame:
    return access_tables(spark, path).read("access")


def read_stored_day(spark: SparkSession, path: str, day: str) -> DataFrame:
    """One day of the stored table; only that day's files are read."""
    return access_tables(spark, path).read("access", require_day(day)).where(F.col("day") == F.lit(day))


def replace_access_day(access_day: DataFrame, path: str, day: str) -> None:
    """Make one day of the stored table hold exactly the rows of ``access_day``
    with that day. Readers see the old day or the new one; a failed write changes
    nothing."""
    require_day(day)
    table = access_tables(access_day.sparkSession, path)
    table.publish({"access": table.write("access", access_day.where(F.col("day") == F.lit(day)))}, replaced=[day])


def compact_access_table(spark: SparkSession, path: str) -> list[str]:
    """Merge the small files that loads have left in each day; see ``versions``."""
    return access_tables(spark, path).compact("access")
