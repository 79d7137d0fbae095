"""New city ranges and erased addresses in the stored table, and sets of videos."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from accesslens.operators.bundles import course_bundles
from accesslens.operators.geo import InvalidRangesError
from accesslens.plans import maintenance
from accesslens.schema import ACCESS, LEARNER_REQUESTS
from accesslens.sources import stored


def requests(spark, *rows):
    return spark.createDataFrame([("u", "video", i, 5, ip, city, "t", day) for day, i, ip, city in rows], ACCESS)


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_release_relabels_the_table_and_names_changed_days(spark, scratch_dir):
    rows = requests(spark, ("20240510", 1, "0.0.0.1", "A"), ("20240510", 1, "0.0.0.2", None), ("20240510", 2, "0.0.0.9", "B"), ("20240511", 3, "0.0.0.9", "B"))
    path = scratch_dir + "/access"
    stored.write_access_table(rows, path)

    def ranges(*rows):
        return spark.createDataFrame(rows, "ip_start long, ip_end long, city string")

    with pytest.raises(InvalidRangesError):
        maintenance.publish_ip_release(spark, path, ranges((0, 5, "A"), (5, 9, "B")))
    assert bag(stored.read_access_table(spark, path)) == bag(rows)
    release = maintenance.publish_ip_release(spark, path, ranges((0, 1, "A"), (2, 5, "C"), (6, 9, "B")))
    assert bag(release.reports) == Counter([("20240510", "A", 1, 1, 1, 1), ("20240510", "C", 1, 1, 1, None), ("20240510", "B", 2, 1, 1, 1), ("20240511", "B", 3, 1, 1, 1)])
    assert [r.day for r in release.changed_days.collect()] == ["20240510"]
    assert {r.city for r in stored.read_stored_day(spark, path, "20240510").collect()} == {"A", "B", "C"}


def test_erased_addresses_leave_other_days_alone(spark, scratch_dir):
    path = scratch_dir + "/access"
    kept = requests(spark, ("20240510", 1, "1.1.1.17", None), ("20240510", 1, "1.1.1.17", None), ("20240511", 2, None, "B"), ("", 2, "2.2.2.2", "B"))
    stored.write_access_table(kept.unionAll(requests(spark, ("20240510", 1, "1.1.1.1", "A"), ("20240510", 2, "1.1.1.1", "A"), ("", 1, "1.1.1.1", "A"))), path)
    before = stored.access_tables(spark, path).folders("access")
    listed = spark.createDataFrame([("1.1.1.1",), ("1.1.1.1",), (None,), ("9.9.9.9",)], "ip string")
    erasure = maintenance.erase_visitors(spark, path, listed)
    assert erasure.erased == {"20240510": 2, "": 1}
    assert bag(stored.read_access_table(spark, path)) == bag(kept)
    assert stored.access_tables(spark, path).folders("access")["day=20240511"] == before["day=20240511"]
    again = maintenance.erase_visitors(spark, path, listed)
    assert again.erased == {} and again.to_remove == erasure.to_remove
    left = spark.read.parquet(*erasure.to_remove)
    assert left.where("ip = '1.1.1.1'").count() == 3


@pytest.mark.parametrize("at_least", [2, 10, 50])
def test_course_bundles_of_any_size(spark, at_least):
    watched = {f"10.0.0.{i}": {v for v in range(1, 12) if (i * v) % 7 < 3 or v in (3, 10)} for i in range(30)}
    rows = [("video", v, 1, ip, "t", "d") for ip, videos in watched.items() for v in videos for _ in range(2)]
    rows += [("code", 5, 1, f"10.0.1.{i}", "t", "d") for i in range(20)]
    expected = {}
    for size in range(2, 12):
        for videos in combinations(range(1, 12), size):
            n = sum(own.issuperset(videos) for own in watched.values())
            if n >= at_least and n >= 5:  # a tenth of 50 learners
                expected[",".join(map(str, videos))] = size, n
    got = course_bundles(spark.createDataFrame(rows, LEARNER_REQUESTS).orderBy(F.rand(1)), percent=10, at_least=at_least)
    assert {r.videos: (r["size"], r.learners) for r in got.collect()} == expected
    assert got.count() == len(expected)


def test_course_bundles_read_the_requests_twice_at_most(spark):
    rows = [("video", v, 1, f"10.0.0.{i}", "t", "d") for i in range(10) for v in range(1, 4 + i % 2)]
    rows += [("video", 1, 1, None, "t", "d"), ("video", 2, 1, None, "t", "d"), ("video", None, 1, "10.0.0.0", "t", "d"),
             (None, 3, 1, None, "t", "d"), ("video", None, 1, "10.0.2.1", "t", "d")]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    requests = spark.createDataFrame(rows, LEARNER_REQUESTS).mapInArrow(counted, LEARNER_REQUESTS)
    got = {r.videos: (r["size"], r.learners) for r in course_bundles(requests, percent=1, at_least=5).collect()}
    assert got == {"1,2": (2, 11), "1,3": (2, 10), "2,3": (2, 10), "1,2,3": (3, 10), "1,4": (2, 5), "2,4": (2, 5), "3,4": (2, 5),
                   "1,2,4": (3, 5), "1,3,4": (3, 5), "2,3,4": (3, 5), "1,2,3,4": (4, 5)}
    assert read.value <= 2 * len(rows)
    assert course_bundles(requests, at_least=12).isEmpty()
    assert course_bundles(requests.limit(0)).isEmpty()
