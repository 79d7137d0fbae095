"""Range validation against brute force, and ranking rules on built rows."""

import random

import pytest

from accesslens.operators import geo, reports
from accesslens.operators.geo import validate_ip_ranges
from accesslens.schema import LOG_LINES
from accesslens.streaming import streams


def brute_overlaps(rows):
    out = []
    good = [r for r in rows if r[0] is not None and r[1] is not None and r[0] <= r[1]]
    for i in range(len(good)):
        for j in range(i + 1, len(good)):
            a, b = sorted([good[i], good[j]])
            if a[0] <= b[1] and b[0] <= a[1]:
                out.append(("overlap", a[0], a[1], a[2], b[0], b[1]))
    return out


def test_validation_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        start = rnd.randrange(0, 1 << 22)
        rows.append((start, start + rnd.choice([0, 10, 300, 70000, 200000]), f"c{i % 7}"))
    rows += [(5, 1, "rev"), (None, 9, "nul"), (100, 200, "dup"), (100, 200, "dup")]
    df = spark.createDataFrame(rows, "ip_start long, ip_end long, city string")
    got = sorted(tuple(r) for r in validate_ip_ranges(df).where("problem = 'overlap'").collect())
    assert got == sorted(brute_overlaps(rows))
    kinds = {r.problem for r in validate_ip_ranges(df).collect()}
    assert {"reversed", "null_bound", "overlap"} <= kinds


def _counts(spark, rows):
    return spark.createDataFrame(rows, "day string, city string, cms_id long, times long")


def test_ties_break_by_smaller_id(spark):
    rows = [("20240510", "X", 9, 5), ("20240510", "X", 4, 3), ("20240510", "X", 2, 3), ("20240510", "X", 6, 3)]
    top = reports.top_per_group(_counts(spark, rows), ("day", "city"), 3).orderBy("times_rank").collect()
    assert [(r.cms_id, r.times_rank) for r in top] == [(9, 1), (2, 2), (4, 3)]


def test_ranks_restart_each_day_and_city(spark):
    rows = [("d1", "X", 1, 5), ("d1", "X", 2, 4), ("d2", "X", 2, 9), ("d2", "Y", 3, 1)]
    ranked = reports.city_content_rank(_counts(spark, rows)).collect()
    assert {(r.day, r.city, r.cms_id, r.times_rank) for r in ranked} == {
        ("d1", "X", 1, 1), ("d1", "X", 2, 2), ("d2", "X", 2, 1), ("d2", "Y", 3, 1)
    }


def test_video_and_code_share_a_count_in_content_report(spark):
    access = spark.createDataFrame(
        [("video", 7)] * 2 + [("code", 7)] + [("", 0)] * 4, "cms_type string, cms_id long"
    ).selectExpr("'20240510' AS day", "'X' AS city", "cms_type", "cms_id")
    videos = {(r.cms_id, r.times) for r in reports.city_top_videos(access, "20240510").collect()}
    content = [(r.cms_id, r.times) for r in reports.city_top_content(access, "20240510").orderBy("times_rank").collect()]
    assert videos == {(7, 2)}
    assert content == [(0, 4), (7, 3)]


def test_sql_day_parameter_is_text(spark):
    access = spark.createDataFrame([("20240510", "video", 1)], "day string, cms_type string, cms_id long")
    assert reports.video_views_sql(spark, access, "n/a").count() == 0
    assert reports.video_views_sql(spark, access, "20240510").count() == 1


def test_large_range_tables_are_merged_with_the_addresses(spark):
    rng = random.Random(4)
    cuts = sorted(rng.sample(range(1 << 32), 900)) + [1 << 32]
    ranges = [(a, b - 1 if i % 3 else (a + b) // 2, f"c{i}" if i % 11 else None) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if i % 5]
    numbers = [n for a, b, _ in ranges[:300] for n in (a - 1, a, b, b + 1) if 0 <= n < 1 << 32] + [0, (1 << 32) - 1] + [rng.randrange(1 << 32) for _ in range(500)]
    texts = [".".join(str(n >> s & 255) for s in (24, 16, 8, 0)) for n in numbers] * 2 + ["x", "", None, "1.2.3"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, ip string")
    table = spark.createDataFrame(ranges, "ip_start long, ip_end long, city string")

    def located(index):
        return sorted(map(str, geo.locate(df, table, index=index, extra=("_ip_start", "_ip_end")).collect()))

    small = geo.build_range_index(table, row_limit=10**7)
    large = geo.build_range_index(table, row_limit=1)
    assert small.broadcast and not large.broadcast
    assert located(large) == located(small)
    assert sum("_ip_start=None" not in r for r in located(large)) > 500


@pytest.mark.parametrize("start", [streams.start_live_video_views, streams.start_windowed_video_views])
def test_streams_without_cities_only_validate_the_ranges(spark, scratch_dir, monkeypatch, start):
    monkeypatch.setattr(streams, "locate", None)  # a lookup would fail
    spark.createDataFrame([], LOG_LINES).write.parquet(scratch_dir + "/in")
    lines, columns = streams.log_stream(spark, scratch_dir + "/in"), "ip_start long, ip_end long, city string"
    start(lines, spark.createDataFrame([(0, 9, "A")], columns), scratch_dir + "/out", scratch_dir + "/ckpt").awaitTermination()
    with pytest.raises(geo.InvalidRangesError):
        start(lines, spark.createDataFrame([(0, 9, "A"), (5, 12, "B")], columns), scratch_dir + "/out", scratch_dir + "/ckpt")
