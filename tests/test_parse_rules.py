"""Parsing rules on hand-built lines. The lines are made up for the test."""

import pytest

from accesslens.operators import parse
from accesslens.operators.geo import InvalidRangesError, enrich_ip_city

P = "http://www.studyhall.example/"
BASE = ["2024-05-10 08:00:00", P + "video/7", "10", "10.0.0.1"]


def line(time=BASE[0], url=BASE[1], traffic=BASE[2], ip=BASE[3], extra=None):
    fields = [time, url, traffic, ip] + ([extra] if extra is not None else [])
    return "\t".join(fields)


CASES = [
    (line(), ("video", 7, "20240510"), None),
    (line(extra="more"), ("video", 7, "20240510"), None),
    (line(url=P + "code/7/x"), ("code", 7, "20240510"), None),
    (line(url=P), ("", 0, "20240510"), None),
    (line(url=P + "video/"), ("", 0, "20240510"), None),
    (line(url=P + "/7"), ("", 7, "20240510"), None),
    (line(url="http://r.example/?u=" + P + "video/7"), ("video", 7, "20240510"), None),
    (line(url="-"), ("", 0, "20240510"), None),
    (line(url="https://m.studyhall.example/video/7"), ("", 0, "20240510"), None),
    (line(url=P + "Video/7"), ("Video", 7, "20240510"), None),
    (line(traffic="-5"), ("video", 7, "20240510"), None),
    (line(traffic="007"), ("video", 7, "20240510"), None),
    (line(traffic="+3"), ("video", 7, "20240510"), None),
    (line(time="2024/05/10 08:00"), ("video", 7, "2024/05/10"), None),
    (line(url=P + "video/7?from=home"), None, "bad_cms_id"),
    (line(url=P + "video//7"), None, "bad_cms_id"),
    (line(url=P + "course/list"), None, "bad_cms_id"),
    (line(url=P + "video/٣"), None, "bad_cms_id"),
    (line(traffic="-"), None, "bad_traffic"),
    (line(traffic=" 10"), None, "bad_traffic"),
    (line(traffic="1.5"), None, "bad_traffic"),
    (line(traffic="9223372036854775808"), None, "bad_traffic"),
    (line(traffic=""), None, "bad_traffic"),
    (line(ip=""), None, "too_few_fields"),
    ("", None, "too_few_fields"),
    ("\t\t\t", None, "too_few_fields"),
    ("a\tb", None, "too_few_fields"),
    (line(time="2024-5-3"), None, "bad_time"),
    (line(time="n/a"), None, "bad_time"),
    (line(traffic="-", url=P + "course/list"), None, "bad_traffic"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [("f", i, value) for i, (value, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    got = {r["line_no"]: r for r in parse.classify_lines(df, P).collect()}
    return got


@pytest.mark.parametrize("i", range(len(CASES)))
def test_line_outcome(classified, i):
    _, key, reason = CASES[i]
    row = classified[i]
    assert row["reason"] == reason
    if key is not None:
        assert (row["cms_type"], row["cms_id"], row["day"]) == key


def test_split_counts_trailing_empty_fields(spark):
    df = spark.createDataFrame(
        [("f", 1, "a\tb\t"), ("f", 2, ""), ("f", 3, "a\t\tb"), ("f", 4, "\ta")], "file_name string, line_no long, value string"
    )
    got = {r.line_no: (r.n_fields, r.time, r.url, r.traffic_text) for r in parse.split_log_fields(df).collect()}
    assert got == {1: (2, "a", "b", None), 2: (0, None, None, None), 3: (3, "a", "", "b"), 4: (2, "", "a", None)}


def test_accepted_plus_rejected_equals_input(spark, data_root):
    from accesslens.sources.tables import ip_ranges, log_lines

    lines = log_lines(spark, f"{data_root}/odd")
    accepted = parse.parse_access_log(lines, ip_ranges(spark, f"{data_root}/odd")).count()
    rejected = parse.reject_malformed_lines(lines).count()
    assert accepted + rejected == lines.count()


RANGES = [
    (167772160, 167837695, "Alpha"),  # 10.0.0.0 - 10.0.255.255
    (167837696, 167903231, "Beta"),  # 10.1.0.0 - 10.1.255.255
    (167903232, 168099839, "Gamma"),  # 10.2.0.0 - 10.4.255.255, three /16 blocks
    (168099840, 168100095, "Delta"),  # 10.5.0.0 - 10.5.0.255
    (168100096, 168100351, "Eps"),  # 10.5.1.0 - 10.5.1.255, same /16 block
]


@pytest.mark.parametrize(
    "ip,city",
    [
        ("10.0.255.255", "Alpha"),
        ("10.1.0.0", "Beta"),
        ("10.3.7.7", "Gamma"),
        ("10.4.255.255", "Gamma"),
        ("10.5.0.9", "Delta"),
        ("10.5.1.0", "Eps"),
        ("10.5.2.0", "unknown"),
        ("10.25.0.0", "unknown"),
        ("10.0.0.256", "unknown"),
        ("::1", "unknown"),
        ("", "unknown"),
        (" 10.0.0.1", "unknown"),
    ],
)
def test_city_lookup(spark, ip, city):
    ranges = spark.createDataFrame(RANGES, "ip_start long, ip_end long, city string")
    df = spark.createDataFrame([(ip,)], "ip string")
    assert enrich_ip_city(df, ranges).first()["city"] == city


def test_lookup_keeps_row_count(spark):
    ranges = spark.createDataFrame(RANGES, "ip_start long, ip_end long, city string")
    ips = [(f"10.{a}.{b}.{c}",) for a in range(7) for b in (0, 1, 200) for c in (0, 255)]
    df = spark.createDataFrame(ips * 2, "ip string")
    assert enrich_ip_city(df, ranges).count() == len(ips) * 2


def test_overlapping_ranges_fail(spark):
    ranges = spark.createDataFrame(RANGES + [(167837000, 167838000, "Overlap")], "ip_start long, ip_end long, city string")
    df = spark.createDataFrame([("10.0.0.1",)], "ip string")
    with pytest.raises(InvalidRangesError):
        enrich_ip_city(df, ranges).collect()
