"""Round trips through the stored access table, file report tables and a
JDBC database (embedded, in-memory Derby inside the Spark JVM)."""

import uuid

import pytest

from accesslens.operators.reports import report_rows
from accesslens.sources import stored

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _access(spark, rows):
    return spark.createDataFrame(rows, stored.ACCESS)


def test_partitioned_table_keeps_day_text_and_prunes(spark, scratch_dir):
    path = scratch_dir + "/access"
    rows = [("u", "video", 1, 5, "1.1.1.1", "X", "2024-05-10 00:00:00", "20240510")] * 2
    rows += [("u", "video", 2, 5, "1.1.1.1", "X", "2024-05-11 00:00:00", "20240511")]
    stored.write_access_table(_access(spark, rows), path)
    day = stored.read_stored_day(spark, path, "20240510")
    assert [r.day for r in day.collect()] == ["20240510", "20240510"]
    assert "PartitionFilters: [isnotnull(day" in day._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(Exception):
        stored.write_access_table(_access(spark, rows), path)
    with pytest.raises(ValueError):
        stored.read_stored_day(spark, path, "2024-05-10")


def _reports(spark, day, n):
    views = spark.createDataFrame([(day, i, 10 * i) for i in range(1, n + 1)], "day string, cms_id long, times long")
    traffic = spark.createDataFrame([(day, i, 100 * i) for i in range(1, n + 1)], "day string, cms_id long, traffics long")
    city = spark.createDataFrame(
        [(day, i, "南湖市", 10 * i, i) for i in range(1, n + 1)], "day string, cms_id long, city string, times long, times_rank int"
    )
    return views, traffic, city
