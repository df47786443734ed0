"""Daily demand per restaurant: its usual level times the rhythm of the week that all restaurants share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

DAYS = 7


def _weekdays(totals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For each ISO weekday, how its orders compare with an average day's, over all restaurants.

    A rhythm that isn't stronger than the chance of single orders is drawn towards 1.
    """
    span = totals.sparkSession.createDataFrame([(first, last)], "first date, last date")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(totals, "day", "left")
    per = calendar.groupBy((F.weekday("day") + 1).alias("weekday")).agg(F.avg(F.coalesce("orders", F.lit(0))).alias("mean"), F.count(F.lit(1)).alias("days"))
    rows = per.collect()  # seven at most
    level = sum(r["mean"] * r.days for r in rows) / sum(r.days for r in rows)
    spread = sum((r["mean"] / level - 1) ** 2 for r in rows) / len(rows) if level else 0
    chance = sum(1 / (level * r.days) for r in rows) / len(rows) if level else 0
    trust = max(0.0, 1 - chance / spread) if spread else 0.0
    factors = {r.weekday: 1 + trust * (r["mean"] / level - 1) if level else 1.0 for r in rows}
    return totals.sparkSession.createDataFrame([(k, float(factors.get(k, 1.0))) for k in range(1, 8)], "weekday int, factor double")


def _expected(daily: DataFrame, totals: DataFrame, first: dt.date, last: dt.date, since: dt.date) -> DataFrame:
    """Expected orders on each of the ``DAYS`` days from ``since``, learned from the days up to ``last``."""
    known = daily.where(F.col("day") <= F.lit(last))
    days = F.sequence(F.lit(since), F.lit(since + dt.timedelta(days=DAYS - 1)))
    level = F.coalesce(F.sum(F.when(F.col("day") <= F.lit(last), F.col("orders"))), F.lit(0)) / max((last - first).days + 1, 1)
    rows = daily.groupBy("RestaurantID").agg(level.alias("level")).select("RestaurantID", "level", F.explode(days).alias("day"))
    if known.isEmpty():
        return rows.select("RestaurantID", "day", F.lit(0.0).alias("forecast"))
    rhythm = F.broadcast(_weekdays(totals.where(F.col("day") <= F.lit(last)), first, last))  # seven rows
    return rows.withColumn("weekday", F.weekday("day") + 1).join(rhythm, "weekday").select("RestaurantID", "day", (F.col("level") * F.col("factor")).alias("forecast"))


def forecast_demand(orders: DataFrame) -> DataFrame:
    """Orders per restaurant and day: a test over the last known week and a forecast of the next.

    The last week, up to the latest day L with an order, is forecast from earlier days only. ``actual`` is
    null after L. A restaurant without earlier orders is expected to have none. Without orders, no rows.
    """
    known = orders.where(F.col("RestaurantID").isNotNull() & F.col("OrderDate").isNotNull())
    daily = cut_lineage(known.groupBy("RestaurantID", F.to_date("OrderDate").alias("day")).agg(F.count(F.lit(1)).alias("orders")))
    totals = cut_lineage(daily.groupBy("day").agg(F.sum("orders").alias("orders")))
    first, latest = totals.agg(F.min("day"), F.max("day")).first()
    if latest is None:
        return daily.select("RestaurantID", "day", F.col("orders").alias("actual"), F.lit(0.0).alias("forecast"))
    week = dt.timedelta(days=DAYS)
    tested = _expected(daily, totals, first, latest - week, latest - week + dt.timedelta(days=1)).join(daily, ["RestaurantID", "day"], "left")
    coming = _expected(daily, totals, first, latest, latest + dt.timedelta(days=1))
    return tested.select("RestaurantID", "day", F.coalesce("orders", F.lit(0)).alias("actual"), "forecast").unionByName(
        coming.select("RestaurantID", "day", F.lit(None).cast("bigint").alias("actual"), "forecast"))
