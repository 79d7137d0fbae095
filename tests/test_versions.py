"""Stored tables change completely or not at all, whoever writes them."""

import pytest
from pyspark.sql import functions as F

from accesslens.operators import geo
from accesslens.plans import jobs
from accesslens.schema import ACCESS, CITY_TOP, LOG_LINES, VIDEO_TRAFFIC, VIDEO_VIEWS
from accesslens.streaming import streams


def reports(spark, day, n):
    return (spark.createDataFrame([(day, 1, n)], VIDEO_VIEWS), spark.createDataFrame([(day, 1, n)], VIDEO_TRAFFIC),
            spark.createDataFrame([(day, 1, "X", n, 1)], CITY_TOP))


def broken(df):
    """The same rows, but reading them fails."""
    return df.withColumn("day", F.when(F.length("day") > 0, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("day")).cast("string"))


def log_line(i, day, arrived):
    value = f"{day} 10:00:{i:02d}\thttp://www.studyhall.example/video/{i}\t10\t1.2.3.4"
    return f"web/access_{i}.log", 1, arrived, value


def test_replaced_range_file_is_checked_again(spark, scratch_dir):
    path = scratch_dir + "/ranges"
    requests = spark.createDataFrame([("0.0.0.5",)], "ip string")

    def store(rows):
        spark.createDataFrame(rows, "ip_start long, ip_end long, city string").coalesce(1).write.mode("overwrite").parquet(path)

    store([(0, 9, "A")])
    assert geo.enrich_ip_city(requests, spark.read.parquet(path)).first().city == "A"
    store([(0, 9, "A"), (5, 12, "B")])
    with pytest.raises(geo.InvalidRangesError):
        geo.enrich_ip_city(requests, spark.read.parquet(path))


def test_large_range_tables_get_narrow_blocks(spark):
    ranges = spark.range(5000).select((F.col("id") * 65536).alias("ip_start"), (F.col("id") * 65536 + 65535).alias("ip_end"), F.lit("A").alias("city"))
    index = geo.build_range_index(ranges, row_limit=100)
    assert not index.broadcast and index.bits <= 16


def test_text_scan_needs_no_shuffle_and_keeps_names(spark, scratch_dir):
    import os

    name = "w 1/a%20b+ü.log"
    os.makedirs(scratch_dir + "/logs/w 1")
    with open(f"{scratch_dir}/logs/{name}", "w", encoding="utf-8") as handle:
        handle.write("one\ntwo\n")
    lines = jobs.read_lines(spark, scratch_dir + "/logs", "text")
    assert {(r.file_name, r.value) for r in lines.collect()} == {(name, "one"), (name, "two")}
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()


def test_bad_day_is_refused_before_reading():
    with pytest.raises(SystemExit, match="yyyyMMdd"):
        jobs.main(["daily-reports", "/no/lines", "/no/ranges", "/no/reports", "2024-05-10"])
