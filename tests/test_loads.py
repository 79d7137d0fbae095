"""Loads that read every line once, and reports that follow them."""

import os
import uuid
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from accesslens.operators.parse import parse_access_log
from accesslens.operators.reports import report_rows
from accesslens.plans import jobs
from accesslens.schema import ACCESS, LOG_LINES
from accesslens.sources import stored

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
SITE = "http://www.studyhall.example/"


def bag(df):
    return Counter(map(str, df.collect()))


@pytest.fixture
def ranges(spark):
    return spark.createDataFrame([(0, 2**31, "Y"), (2**31 + 1, 2**32 - 1, "Z")], "ip_start long, ip_end long, city string")


def request(i, day="2024-05-10", ip="1.2.3.4"):
    """A made-up log line."""
    return f"{day} 10:00:00\t{SITE}video/{i}\t{i}\t{ip}"


def write(folder, name, *lines):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_stored_days_are_sorted_in_few_files(spark, scratch_dir):
    rows = spark.range(160_000).repartition(8).selectExpr(  # long made-up addresses, as few or short values need no filter
        "'u' AS url", "element_at(array('video', 'code', 'article'), int(1 + id % 3)) AS cms_type", "id % 500 AS cms_id", "1L AS traffic",
        "concat(id, repeat('0', 40)) AS ip", "'X' AS city", "'t' AS time", "concat('2024051', id % 4) AS day")
    stored.write_access_table(rows, scratch_dir + "/access")
    files = spark.read.parquet(scratch_dir + "/access/access").inputFiles()
    assert len(files) == 4
    held = duckdb.sql(f"SELECT * FROM read_parquet('{files[0].removeprefix('file://')}')").fetchall()
    assert [r[1:3] for r in held] == sorted(r[1:3] for r in held)
    filters = duckdb.sql(f"SELECT path_in_schema FROM parquet_metadata('{files[0].removeprefix('file://')}') WHERE bloom_filter_offset IS NOT NULL").fetchall()
    assert ("ip",) in filters


def arrivals(spark, *rows):
    return spark.createDataFrame([("f", i, datetime(2024, 5, day), value) for i, (day, value) in enumerate(rows)], LOG_LINES)


def test_stored_table_refuses_other_data_and_keeps_empty_days(spark, scratch_dir, ranges):
    spark.range(1).write.parquet(scratch_dir + "/other")
    rows = spark.createDataFrame([("u", "video", 1, 5, "1.1.1.1", "X", "----------", day) for day in ("", "~", "~x", "a/b", "20240510")], ACCESS)
    with pytest.raises(ValueError, match="not empty"):
        stored.write_access_table(rows, scratch_dir + "/other")
    with pytest.raises(ValueError, match="not empty"):
        jobs.log_to_parquet(arrivals(spark, (1, request(1))), ranges, scratch_dir + "/access", scratch_dir + "/other")
    assert not os.path.exists(scratch_dir + "/access")
    stored.write_access_table(rows, scratch_dir + "/access")
    stored.write_access_table(rows, scratch_dir + "/access", "append")
    stored.compact_access_table(spark, scratch_dir + "/access")
    assert bag(stored.read_access_table(spark, scratch_dir + "/access")) == bag(rows.unionAll(rows))
