"""Changes to the whole stored access table: new city ranges, and erased addresses.

Both jobs write new files beside the old ones and publish them in one step (see
``versions``), so readers see the table before or after. If another writer publishes
meanwhile they fail without a change and can be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.config import VIDEO
from accesslens.operators.geo import assert_valid_ranges, enrich_ip_city
from accesslens.operators.reports import city_top
from accesslens.sources.stored import access_tables
from accesslens.sources.versions import folder_value


def compared_city_tops(old: DataFrame, new: DataFrame) -> DataFrame:
    """The three most requested videos per day and city among the requests ``new``, and
    the rank that each had among ``old``: null if it was not there. Rows that only ``old``
    has come with a null ``times_rank``."""
    before = city_top(old.where(F.col("city").isNotNull())).select("day", "city", "cms_id", F.col("times_rank").alias("old_rank"), F.col("times").alias("old_times"))
    return city_top(new).join(before, ["day", "city", "cms_id"], "full").select("day", "city", "cms_id", "times", "times_rank", "old_rank", "old_times")


@dataclass
class Release:
    """The new city reports with former ranks, and the days on which they differ."""

    reports: DataFrame
    changed_days: DataFrame


def publish_ip_release(spark: SparkSession, path: str, release: DataFrame) -> Release:
    """Give every request of the stored table its city from a new range table.

    An unusable release raises an error before anything is written. The reports are
    read from the table's files before and after, so take what is needed from them
    before old files are removed."""
    assert_valid_ranges(release)
    tables = access_tables(spark, path)
    number, before = tables.number(), tables.folders("access")
    old = tables.read_folders("access", before)
    written = tables.write("access", enrich_ip_city(old, release, validate=False))
    tables.publish({"access": written}, replaced=None, based_on=number)
    video = F.col("cms_type") == VIDEO
    tops = compared_city_tops(old.where(video), tables.read_folders("access", written).where(video))
    same = F.col("times_rank").eqNullSafe(F.col("old_rank")) & F.col("times").eqNullSafe(F.col("old_times"))
    return Release(tops.where(F.col("times_rank").isNotNull()).drop("old_times"), tops.where(~same).select("day").distinct())


@dataclass
class Erasure:
    """Rows erased per day, and folders that still hold earlier contents."""

    erased: dict[str, int]
    to_remove: list[str]


def erase_visitors(spark: SparkSession, path: str, addresses: DataFrame) -> Erasure:
    """Drop all requests of the given addresses (``ip``, whole texts) from the stored
    table. Days without such requests are not written again.

    The addresses are gone for good only once the folders in ``to_remove`` are deleted.
    That is left to whoever runs the store, who knows when no query reads them; a run
    without anything to erase lists what is still there."""
    tables = access_tables(spark, path)
    number, folders = tables.number(), tables.folders("access")
    listed = addresses.select("ip").distinct()
    erased = {r.day: r.n for r in tables.read_folders("access", folders).join(listed, "ip", "left_semi").groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    if erased:
        touched = {folder: runs for folder, runs in folders.items() if folder_value(folder) in erased}
        rest = tables.read_folders("access", touched).join(listed, "ip", "left_anti")
        tables.publish({"access": tables.write("access", rest)}, {"access": list(touched)}, based_on=number)
    return Erasure(erased, tables.replaced_folders())
