"""Totals for a dashboard, with every subtotal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.config import UNKNOWN_CITY


def dashboard_totals(access: DataFrame) -> DataFrame:
    """Requests, bytes and distinct addresses for every combination of day, content type
    and city, and for every subset of these three; null stands for all values. Requests
    without a city count as ``unknown``.

    Addresses cannot be added up over days or cities, so each level counts them anew. Rows
    are first reduced to one per address and combination, which is what the levels share."""
    city = F.coalesce("city", F.lit(UNKNOWN_CITY)).alias("city")
    visits = access.groupBy("day", "cms_type", city, "ip").agg(F.count(F.lit(1)).alias("requests"), F.sum("traffic").alias("traffic"))
    return visits.cube("day", "cms_type", "city").agg(
        F.sum("requests").alias("requests"), F.sum("traffic").alias("traffic"), F.count_distinct("ip").alias("visitors"))


DASHBOARD_TOTALS_SQL = """
SELECT day, cms_type, city, count(*) AS requests, CAST(sum(traffic) AS BIGINT) AS traffic, count(DISTINCT ip) AS visitors
FROM (SELECT * REPLACE (coalesce(city, 'unknown') AS city) FROM access_history)
GROUP BY CUBE (day, cms_type, city)
"""
