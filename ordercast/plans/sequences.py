"""Reports that follow each customer's or driver's orders in time order.

All of them use the bucketed scans of ``operators.ordered``: event times fall in a bounded span,
so a key's rows split over (key, minute) tasks and only one summary row per minute is scanned
per key. A customer holding a third of all orders is therefore spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import money_sum, utc_day
from ..operators.ordered import equal_buckets, global_row_number, running_per_key, sessionize
from ..session import cut_lineage
from . import inputs

_MICROS = 1_000_000


def _dated_customers(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())


def repeat_intervals(facts: DataFrame) -> DataFrame:
    scanned = running_per_key(
        _dated_customers(facts).select("OrderID", "CustomerID", "OrderDate"),
        "CustomerID", "OrderDate", "OrderID", {},
        {"previous_order_id": "OrderID", "_prev_date": "OrderDate"},
    )
    gap = F.floor((F.unix_micros("OrderDate") - F.unix_micros("_prev_date")) / F.lit(_MICROS)).cast("bigint")
    return scanned.where(F.col("previous_order_id").isNotNull()).select(
        "OrderID", "CustomerID", "previous_order_id", gap.alias("gap_seconds"), F.col("position").alias("order_number")
    )


def customer_repeat_interval(spark: SparkSession, root: str) -> DataFrame:
    """Time between each order and the same customer's previous order."""
    return repeat_intervals(inputs.facts(spark, root))


def running_spend(facts: DataFrame) -> DataFrame:
    scanned = running_per_key(
        _dated_customers(facts).select("OrderID", "CustomerID", "OrderDate", "OrderValue", "TipAmount"),
        "CustomerID", "OrderDate", "OrderID",
        {
            "cumulative_spend": F.col("OrderValue").cast("decimal(18,2)"),
            "cumulative_tips": F.col("TipAmount").cast("decimal(18,2)"),
        },
    )
    return scanned.select(
        "OrderID", "CustomerID", "OrderDate", F.col("position").alias("order_number"),
        F.col("cumulative_spend").cast("decimal(18,2)").alias("cumulative_spend"),
        F.col("cumulative_tips").cast("decimal(18,2)").alias("cumulative_tips"),
    )


def running_spend_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Running order count and cumulative spend and tips per customer after each order."""
    return running_spend(inputs.facts(spark, root))


def sessions(facts: DataFrame, key: str, gap_minutes: int, extra: dict) -> DataFrame:
    rows = facts.where(F.col(key).isNotNull() & F.col("OrderDate").isNotNull())
    marked = sessionize(rows, key, "OrderDate", "OrderID", gap_minutes * 60)
    grouped = marked.groupBy(key, "session_start").agg(
        F.max("OrderDate").alias("_last"), F.count(F.lit(1)).alias("orders"), *[v.alias(k) for k, v in extra.items()]
    )
    return grouped.withColumn("session_end", F.col("_last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).drop("_last")


def driver_sessions(facts: DataFrame, gap_minutes: int = 45) -> DataFrame:
    s = sessions(facts, "DriverID", gap_minutes, {"order_value": money_sum("OrderValue")})
    minutes = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(60 * _MICROS)).cast("bigint")
    return s.select("DriverID", "session_start", "session_end", "orders", "order_value", minutes.alias("minutes"))


def driver_activity_sessions(spark: SparkSession, root: str, gap_minutes: int = 45) -> DataFrame:
    """Each driver's orders split into work sessions separated by idle gaps of ``gap_minutes``."""
    return driver_sessions(inputs.facts(spark, root), gap_minutes)


def customer_sessions(facts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    s = sessions(
        facts, "CustomerID", gap_minutes,
        {"restaurants": F.count_distinct("RestaurantID"), "order_value": money_sum("OrderValue")},
    )
    return s.select("CustomerID", "session_start", "session_end", "orders", "restaurants", "order_value")


def customer_order_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each customer's orders grouped into sessions separated by ``gap_minutes`` of inactivity."""
    return customer_sessions(inputs.facts(spark, root), gap_minutes)


def rfm(facts: DataFrame, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores in equal-size buckets over all customers."""
    dated = _dated_customers(facts)
    per = dated.groupBy("CustomerID").agg(
        F.max(utc_day("OrderDate")).alias("_last_day"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(money_sum("OrderValue"), F.lit(0).cast("decimal(18,2)")).alias("monetary"),
    )
    as_of = dated.select(F.date_add(F.max(utc_day("OrderDate")), 1)).scalar()
    # one row per customer, materialised once: the three rankings below all read it
    per = cut_lineage(per.withColumn("recency_days", F.datediff(as_of, F.col("_last_day")).cast("int")).drop("_last_day"))
    total = F.lit(per.count())
    r = global_row_number(per, [F.col("recency_days").desc(), F.col("CustomerID").asc()], "_pr")
    r = r.withColumn("r_score", equal_buckets(F.col("_pr"), total, buckets))
    f = global_row_number(r, [F.col("frequency").asc(), F.col("CustomerID").asc()], "_pf")
    f = f.withColumn("f_score", equal_buckets(F.col("_pf"), total, buckets))
    m = global_row_number(f, [F.col("monetary").asc(), F.col("CustomerID").asc()], "_pm")
    m = m.withColumn("m_score", equal_buckets(F.col("_pm"), total, buckets))
    return m.select("CustomerID", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return rfm(inputs.facts(spark, root))


def driver_utilisation(facts: DataFrame, gap_minutes: int = 45) -> DataFrame:
    """Per driver and UTC hour: minutes inside work sessions and that share of the hour.

    Each session [start, end) is cut at hour boundaries; a session spans at most the fixed
    time span of the data, so the number of hour pieces per session is bounded.
    """
    s = driver_sessions(facts, gap_minutes)
    hour_us = 3600 * _MICROS
    start = F.unix_micros("session_start")
    end = F.unix_micros("session_end")
    hours = F.sequence(F.floor(start / hour_us), F.floor((end - 1) / hour_us))
    pieces = s.select("DriverID", start.alias("_s"), end.alias("_e"), F.explode(hours).alias("_h"))
    lo = F.greatest(F.col("_s"), F.col("_h") * hour_us)
    hi = F.least(F.col("_e"), (F.col("_h") + 1) * hour_us)
    per = pieces.groupBy("DriverID", F.timestamp_micros(F.col("_h") * hour_us).alias("hour")).agg(
        F.sum((hi - lo) / F.lit(60.0 * _MICROS)).alias("busy_minutes")
    )
    return per.withColumn("utilisation", F.col("busy_minutes") / 60.0)


def driver_utilisation_hourly(spark: SparkSession, root: str, gap_minutes: int = 45) -> DataFrame:
    """Minutes per hour each driver spends inside work sessions, to plan shift sizes."""
    return driver_utilisation(inputs.facts(spark, root), gap_minutes)
