"""Forecasts, recommendations and segments against held-out days and known answers,
and plans that leave out the city lookup."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from accesslens.operators import affinity, forecast
from accesslens.plans import catalog
from accesslens.sources.tables import access_history


def test_forecast_beats_repeating_the_previous_day(spark, data_root):
    access = access_history(spark, f"{data_root}/sf0.01").cache()
    counts = defaultdict(dict)
    for row in access.where("cms_type = 'video'").groupBy("day", "cms_id").count().collect():
        counts[row["day"]][row["cms_id"]] = row["count"]
    model = repeated = 0
    for before, day in (("20240425", "20240426"), ("20240427", "20240428"), ("20240429", "20240430")):
        rows = forecast.video_demand_forecast(access.where(F.col("day") < day)).collect()
        assert {r.forecast_day for r in rows} == {day}
        guess = {r.cms_id: r.forecast for r in rows}
        for video in set(guess) | set(counts[day]) | set(counts[before]):
            actual = counts[day].get(video, 0)
            model += abs(guess.get(video, 0) - actual)
            repeated += abs(counts[before].get(video, 0) - actual)
    assert model < repeated


def test_forecast_leaves_out_a_day_loaded_in_part(spark, data_root):
    access = access_history(spark, f"{data_root}/sf0.01")
    total = forecast.video_demand_forecast(access).agg(F.sum("forecast")).first()[0]
    per_day = [r["count"] for r in access.where("cms_type = 'video' AND day < '20240501'").groupBy("day").count().collect()]
    assert min(per_day) <= total <= max(per_day)
    assert forecast.video_demand_forecast(access.limit(0)).count() == 0


def test_every_video_with_company_is_given_related_videos(spark, data_root):
    access = catalog.parse_access_log(spark, f"{data_root}/sf0.001").cache()
    visits = defaultdict(set)
    for r in access.where("cms_type = 'video'").select("day", "ip", "cms_id").collect():
        visits[r.day, r.ip].add(r.cms_id)
    company = {video for videos in visits.values() if len(videos) > 1 for video in videos}
    rows = affinity.related_video_recommendations(access).collect()
    assert {r.cms_id for r in rows} == company
    assert all(r.cms_id != r.related_id and 0 < r.score <= 1 and r.rec_rank <= 10 for r in rows)


def test_repeated_requests_raise_a_related_video(spark):
    # made up: visitor a watches 1 and 2 often and 3 once; b and c watch 2 and 3 alone, once each
    rows = [("a", 1)] * 5 + [("a", 2)] * 5 + [("a", 3), ("b", 2), ("c", 3)]
    access = spark.createDataFrame([("20240501", ip, "video", v) for ip, v in rows], "day string, ip string, cms_type string, cms_id long")
    got = affinity.related_video_recommendations(access).where("cms_id = 1").orderBy("rec_rank").collect()
    assert [r.related_id for r in got] == [2, 3]


@pytest.mark.parametrize("query", [catalog.video_views, catalog.video_traffic, catalog.hourly_requests])
def test_queries_without_a_city_look_none_up(spark, data_root, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


@pytest.mark.parametrize("query", [catalog.heavy_ips, catalog.file_quality])
def test_log_is_scanned_once(spark, data_root, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("access_lines.parquet") == 1
