"""Next-day demand per video from its recent daily history.

The forecast is an exponentially weighted mean of the last ``window`` complete
days' requests. A day with less than half of the median day's requests counts as
loaded only in part. It says little about a whole day's demand, so it is left out
instead of being scaled up. Complete days on which a video had no request count as 0.
"""

from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.config import VIDEO
from accesslens.operators.history import day_number


def video_demand_forecast(access: DataFrame, window: int = 7, alpha: float = 0.3, cms_type: str = VIDEO) -> DataFrame:
    """``cms_id, forecast_day, forecast, last_day_times, mean_times`` for every
    video requested in the last ``window`` complete days. ``forecast_day`` follows
    the last day with any request; ``last_day_times`` belongs to the last complete
    day. Without dated rows the result is empty."""
    dated = access.withColumn("_d", day_number(F.col("day"))).where(F.col("_d").isNotNull())
    # one row per calendar day: a few thousand after years of history
    days = sorted(tuple(row) for row in dated.groupBy("_d").count().collect())
    if not days:
        return access.sparkSession.createDataFrame(
            [], "cms_id bigint, forecast_day string, forecast double, last_day_times bigint, mean_times double"
        )
    typical = median(n for _, n in days)
    recent = [d for d, n in days if 2 * n >= typical][-window:][::-1]
    total = sum((1 - alpha) ** age for age in range(len(recent)))
    weights = F.create_map(*[F.lit(x) for age, d in enumerate(recent) for x in (d, (1 - alpha) ** age / total)])
    videos = dated.where(F.col("_d").isin(recent) & (F.col("cms_type") == F.lit(cms_type)))
    daily = videos.groupBy("cms_id", "_d").agg(F.count(F.lit(1)).alias("times"))
    per_video = daily.groupBy("cms_id").agg(
        F.sum(weights[F.col("_d")] * F.col("times")).alias("forecast"),
        F.sum(F.when(F.col("_d") == F.lit(recent[0]), F.col("times")).otherwise(F.lit(0))).alias("last_day_times"),
        (F.sum("times") / F.lit(float(len(recent)))).alias("mean_times"),
    )
    next_day = F.date_format(F.date_from_unix_date(F.lit(days[-1][0] + 1)), "yyyyMMdd")
    return per_video.select("cms_id", next_day.alias("forecast_day"), "forecast", "last_day_times", "mean_times")
