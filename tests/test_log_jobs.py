"""Cleaning a server log, merging stored files and report tables in a database."""

import uuid
from collections import Counter

import pytest

from accesslens.operators import geo
from accesslens.plans import jobs
from accesslens.sources import stored
from accesslens.sources.tables import access_history

SITE = "http://site.example/"


def test_server_log_lines_are_cleaned_or_rejected(spark, scratch_dir):
    # made-up log lines
    good = '1.2.3.4 - - [03/May/2024:10:00:59 +0800] "GET /video/7?a=$1 HTTP/1.1" 200 '
    bad = ["", "no log line", good + "x", good.replace("03/May", "31/Feb") + "5", good.replace("GET", "POST") + "5", good.replace("200", "404") + "5"]
    rows = [good + "512", good + "512", good + "-", *bad]
    jobs.clean_server_log(spark.createDataFrame([(r,) for r in rows], "value string"), f"{scratch_dir}/out", SITE)
    got = Counter(tuple(r) for r in spark.read.schema("value string, kind string").text(f"{scratch_dir}/out").collect())
    line = "2024-05-03 10:00:59\thttp://site.example/video/7?a=$1\t{}\t1.2.3.4"
    assert got == Counter([(line.format(512), "clean")] * 2 + [(line.format(0), "clean")] + [(b, "rejected") for b in bad])


def test_merging_files_keeps_rows_and_later_loads(spark, data_root, scratch_dir):
    access = access_history(spark, f"{data_root}/sf0.001")
    for _ in range(2):
        stored.write_access_table(access.repartition(3), scratch_dir, "append")
    table = stored.access_tables(spark, scratch_dir)
    want = Counter(tuple(r) for r in access.union(access).collect())
    assert len(stored.compact_access_table(spark, scratch_dir)) == access.select("day").distinct().count()
    assert Counter(tuple(r) for r in table.read("access").collect()) == want
    assert len(table.read("access", "20240425").inputFiles()) == 1
    assert stored.compact_access_table(spark, scratch_dir) == []
    stored.replace_access_day(access, scratch_dir, "20240425")
    assert table.read("access", "20240425").count() == access.where("day = '20240425'").count()
    table.compact("access", file_bytes=2000)
    assert table.read("access").count() == 2 * access.count() - access.where("day = '20240425'").count()


def test_a_list_changed_meanwhile_is_not_overwritten(spark, data_root, scratch_dir):
    access = access_history(spark, f"{data_root}/sf0.001").where("day = '20240425'")
    stored.write_access_table(access, scratch_dir)
    table = stored.access_tables(spark, scratch_dir)
    with pytest.raises(RuntimeError, match="changed"):
        table.publish({"access": table.write("access", access)}, ["20240425"], based_on=0)
    assert table.read("access").count() == access.count()


def test_lookup_by_shuffle_keeps_rows_without_an_address(spark):
    ranges = spark.createDataFrame([(16777216, 16777471, "A")], "ip_start long, ip_end long, city string")
    rows = spark.createDataFrame([("1.0.0.7",), ("",), ("::1",), (None,), ("1.0.1.0",)] * 3, "ip string")
    index = geo.build_range_index(ranges, row_limit=0)
    assert not index.broadcast
    got = Counter(tuple(r) for r in geo.locate(rows, ranges, index=index).collect())
    assert got == {("1.0.0.7", "A"): 3, ("", None): 3, ("::1", None): 3, (None, None): 3, ("1.0.1.0", None): 3}
