"""Business reports over the first-arrival fact rows.

Each report has a DataFrame-level function (taking the facts and any loaded dimension) and a
``(spark, root)`` wrapper that reads the tables under ``root``. All of them are plain
aggregations, joins and windows. A hot customer or restaurant is absorbed by partial aggregation
before the shuffle, or, where single orders meet one row per key, by ``attach``, whose joins adaptive
execution can split. A side is broadcast only after its size is measured at run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.normalize import is_status, iso_weekday, money_sum, status_key, utc_day, utc_hour
from ..operators import dimensions as dims
from ..operators.concurrency import hourly_peaks
from ..operators.keys import attach
from . import inputs

UNKNOWN = "unknown"


# ---------------------------------------------------------------- status and time summaries


def status_totals(facts: DataFrame) -> DataFrame:
    """Orders and money per OrderStatus exactly as decoded (null status is its own group)."""
    return facts.groupBy("OrderStatus").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("OrderValue").alias("order_value"),
        money_sum("DeliveryFee").alias("fees"),
        money_sum("TipAmount").alias("tips"),
    )


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """How many orders and how much order value per status, after ingestion."""
    return status_totals(inputs.facts(spark, root))


def daily_kpis(facts: DataFrame) -> DataFrame:
    dated = facts.where(F.col("OrderDate").isNotNull()).withColumn("day", utc_day("OrderDate"))
    orders = F.count(F.lit(1))
    return dated.groupBy("day").agg(
        orders.alias("orders"),
        money_sum("OrderValue").alias("order_value"),
        money_sum("DeliveryFee").alias("fees"),
        money_sum("TipAmount").alias("tips"),
        F.avg(F.col("OrderValue").cast("double")).alias("avg_order_value"),
        F.count_if(is_status("delivered")).alias("delivered"),
        F.count_if(is_status("cancelled")).alias("cancelled"),
        (F.count_if(is_status("cancelled")) / orders).alias("cancel_rate"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def daily_order_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Orders, value, average basket, fees, tips, cancellation rate and customers per UTC day."""
    return daily_kpis(inputs.facts(spark, root))


def hourly_volume(facts: DataFrame) -> DataFrame:
    dated = facts.where(F.col("OrderDate").isNotNull()).select(
        utc_day("OrderDate").alias("day"), utc_hour("OrderDate").alias("hour"), "OrderValue"
    )
    cells = dated.withColumn("weekday", iso_weekday("day")).groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("OrderValue").alias("order_value"),
        F.count_distinct("day").alias("days"),
    )
    return cells.withColumn("avg_orders_per_day", F.col("orders") / F.col("days"))


def hourly_order_volume(spark: SparkSession, root: str) -> DataFrame:
    """Order count and value per (ISO weekday, UTC hour), to size delivery capacity at peaks."""
    return hourly_volume(inputs.facts(spark, root))


# ---------------------------------------------------------------- restaurants


def restaurant_revenue(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    per = facts.where(F.col("RestaurantID").isNotNull()).groupBy("RestaurantID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(money_sum(F.when(is_status("delivered"), F.col("OrderValue"))), F.lit(0).cast("decimal(18,2)")).alias("delivered_value"),
        F.coalesce(money_sum("TipAmount"), F.lit(0).cast("decimal(18,2)")).alias("tips"),
        F.avg("DeliveryTime").alias("avg_delivery_time"),
    )
    attrs = restaurants.groupBy("RestaurantID").agg(
        F.min("RestaurantName").alias("name"),
        F.min(F.lower(F.trim("CuisineType"))).alias("cuisine"),
    )
    return per.join(attrs, "RestaurantID", "left").select(
        "RestaurantID", "name", "cuisine", "orders", "delivered_value", "tips", "avg_delivery_time"
    )


def revenue_by_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant: orders, delivered value, tips and mean delivery time, with name and cuisine."""
    return restaurant_revenue(inputs.facts(spark, root), inputs.loaded_restaurants(spark, root))


def top_delivered_restaurants(facts: DataFrame, k: int = 10) -> DataFrame:
    per = (
        facts.where(F.col("RestaurantID").isNotNull() & is_status("delivered"))
        .groupBy("RestaurantID")
        .agg(money_sum("OrderValue").alias("delivered_value"), F.count(F.lit(1)).alias("orders"))
    )
    order = [F.col("delivered_value").desc_nulls_last(), F.col("RestaurantID").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "RestaurantID", "delivered_value", "orders",
    )


def top_restaurants_by_delivered_value(spark: SparkSession, root: str) -> DataFrame:
    """The ten restaurants with the highest delivered order value over the whole stream."""
    return top_delivered_restaurants(inputs.facts(spark, root))


def with_cuisine(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Facts with ``cuisine`` resolved from the restaurant's loaded rows, 'unknown' if unresolved."""
    cuisine = dims.restaurant_cuisine(restaurants)
    return attach(facts, cuisine, "RestaurantID").withColumn(
        "cuisine", F.coalesce(F.col("cuisine"), F.lit(UNKNOWN))
    )


def cuisine_daily(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    dated = with_cuisine(facts.where(F.col("OrderDate").isNotNull()), restaurants)
    return dated.withColumn("day", utc_day("OrderDate")).groupBy("day", "cuisine").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("OrderValue").alias("order_value"),
        F.count_distinct("RestaurantID").alias("restaurants"),
    )


def revenue_by_cuisine_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily order count and value per cuisine."""
    return cuisine_daily(inputs.facts(spark, root), inputs.loaded_restaurants(spark, root))


def daily_top_restaurants(facts: DataFrame, k: int = 3, salt_buckets: int = 64) -> DataFrame:
    """Per UTC day the restaurants ranked within the top ``k`` by order value, ties kept.

    rank = 1 + number of restaurants with a strictly greater value that day. A restaurant can
    only make a day's top ``k`` if it is in the top ``k`` of its own hash bucket, so ranks are
    first taken within (day, bucket) and only the survivors meet in one window per day.
    """
    per = (
        facts.where(F.col("OrderDate").isNotNull() & F.col("RestaurantID").isNotNull() & F.col("OrderValue").isNotNull())
        .withColumn("day", utc_day("OrderDate"))
        .groupBy("day", "RestaurantID")
        .agg(money_sum("OrderValue").alias("day_value"), F.count(F.lit(1)).alias("orders"))
    )
    bucket = F.pmod(F.xxhash64("RestaurantID"), F.lit(salt_buckets))
    local = per.withColumn("_b", bucket).withColumn(
        "_r", F.rank().over(Window.partitionBy("day", "_b").orderBy(F.col("day_value").desc()))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.col("day_value").desc())).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "RestaurantID", "day_value", "orders", "rank")


def restaurant_daily_top3(spark: SparkSession, root: str) -> DataFrame:
    """For each day, the three restaurants with the highest order value, ties kept."""
    return daily_top_restaurants(inputs.facts(spark, root))


def cuisine_restaurant_rollup(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    resolved = with_cuisine(facts, restaurants)
    rolled = resolved.rollup("cuisine", "RestaurantID").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("orders"), money_sum("OrderValue").alias("order_value")
    )
    return rolled.select("cuisine", "RestaurantID", F.col("_gid").cast("int").alias("level"), "orders", "order_value")


def gmv_rollup_cuisine_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Order value rolled up from restaurant to cuisine to grand total."""
    return cuisine_restaurant_rollup(inputs.facts(spark, root), inputs.loaded_restaurants(spark, root))


def restaurant_cancellations(facts: DataFrame, min_orders: int = 20) -> DataFrame:
    from ..operators.ordered import global_row_number

    per = facts.where(F.col("RestaurantID").isNotNull()).groupBy("RestaurantID").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(is_status("cancelled")).alias("cancelled")
    ).where(F.col("orders") >= min_orders).withColumn("cancel_rate", F.col("cancelled") / F.col("orders"))
    ranked = global_row_number(
        per, [F.col("cancel_rate").desc(), F.col("orders").desc(), F.col("RestaurantID").asc()], "rank"
    )
    return ranked.select("RestaurantID", "orders", "cancelled", "cancel_rate", "rank")


def cancellation_rate_by_restaurant(spark: SparkSession, root: str, min_orders: int = 20) -> DataFrame:
    """Restaurants with at least ``min_orders`` orders ranked by cancellation rate."""
    return restaurant_cancellations(inputs.facts(spark, root), min_orders)


def restaurant_value_outliers(facts: DataFrame, min_orders: int = 30, z_limit: float = 3.0) -> DataFrame:
    valued = facts.where(F.col("RestaurantID").isNotNull() & F.col("OrderValue").isNotNull())
    stats = valued.groupBy("RestaurantID").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("OrderValue").cast("double")).alias("mean"),
        F.stddev_pop(F.col("OrderValue").cast("double")).alias("stddev"),
    ).where((F.col("_n") >= min_orders) & (F.col("stddev") > 0))
    scored = attach(valued, stats, "RestaurantID", "inner").withColumn(
        "z", (F.col("OrderValue").cast("double") - F.col("mean")) / F.col("stddev")
    )
    return scored.where(F.abs("z") > z_limit).select("OrderID", "RestaurantID", "OrderValue", "mean", "stddev", "z")


def order_value_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Orders more than three population standard deviations from their restaurant's mean value."""
    return restaurant_value_outliers(inputs.facts(spark, root))


def distinct_customers_approx(facts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact order count and HyperLogLog distinct-customer estimate per restaurant.

    The sketch is mergeable, so it is built per task and merged after the shuffle. It holds the customers'
    hashes while they are few and 2**``lg_k`` registers from then on (standard error below 1%), so the many
    restaurants with few customers need little memory.
    """
    return (
        facts.where(F.col("RestaurantID").isNotNull() & F.col("CustomerID").isNotNull())
        .groupBy("RestaurantID")
        .agg(F.count(F.lit(1)).alias("orders"), F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", lg_k)).cast("double").alias("approx_customers"))
        .withColumn("approx_customers", F.greatest(F.col("approx_customers"), F.lit(1.0)))
    )


def distinct_customers_per_restaurant_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per restaurant, cheap at cluster scale."""
    return distinct_customers_approx(inputs.facts(spark, root))


def value_quantiles_by_cuisine(facts: DataFrame, restaurants: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cuisine the exact order count and approximate 50/90/99th percentile of order value.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group (relative rank error
    1/accuracy), merged across tasks, so a large cuisine never gathers its values in one place.
    """
    valued = with_cuisine(facts.where(F.col("OrderValue").isNotNull()), restaurants)
    v = F.col("OrderValue").cast("double")
    return valued.groupBy("cuisine").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(v, 0.5, accuracy).alias("p50"),
        F.percentile_approx(v, 0.9, accuracy).alias("p90"),
        F.percentile_approx(v, 0.99, accuracy).alias("p99"),
    )


def order_value_quantiles_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per cuisine."""
    return value_quantiles_by_cuisine(inputs.facts(spark, root), inputs.loaded_restaurants(spark, root))


# ---------------------------------------------------------------- drivers and vehicles


def with_vehicle(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Facts with ``vehicle_type`` resolved from the driver's loaded rows, 'unknown' if unresolved."""
    vehicle = dims.driver_vehicle(drivers)
    return attach(facts, vehicle, "DriverID").withColumn(
        "vehicle_type", F.coalesce(F.col("vehicle_type"), F.lit(UNKNOWN))
    )


def driver_stats(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    orders = F.count(F.lit(1))
    per = facts.where(F.col("DriverID").isNotNull()).groupBy("DriverID").agg(
        orders.alias("orders"),
        F.count_if(is_status("delivered")).alias("delivered"),
        (F.count_if(is_status("delivered")) / orders).alias("delivered_share"),
        F.avg("DeliveryTime").alias("avg_delivery_time"),
        F.min("DeliveryTime").alias("min_delivery_time"),
        F.max("DeliveryTime").alias("max_delivery_time"),
        F.coalesce(money_sum("TipAmount"), F.lit(0).cast("decimal(18,2)")).alias("tips"),
    )
    return per.join(dims.driver_vehicle(drivers), "DriverID", "left").select(
        "DriverID", "vehicle_type", "orders", "delivered", "delivered_share", "avg_delivery_time",
        "min_delivery_time", "max_delivery_time", "tips",
    )


def driver_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-driver workload, delivered share, delivery-time statistics and tips, with vehicle type."""
    return driver_stats(inputs.facts(spark, root), inputs.loaded_drivers(spark, root))


def vehicle_delivery_times(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    timed = with_vehicle(facts.where(F.col("DeliveryTime").isNotNull()), drivers)
    return timed.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("DeliveryTime").alias("avg_delivery_time"),
        F.percentile("DeliveryTime", 0.5).alias("median_delivery_time"),
        F.min("DeliveryTime").alias("min_delivery_time"),
        F.max("DeliveryTime").alias("max_delivery_time"),
    )


def delivery_time_by_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    """Delivery time count, mean, exact median and extremes per vehicle type."""
    return vehicle_delivery_times(inputs.facts(spark, root), inputs.loaded_drivers(spark, root))


def vehicle_tip_rates(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    tipped = with_vehicle(
        facts.where(is_status("delivered") & F.col("OrderValue").isNotNull() & F.col("TipAmount").isNotNull()), drivers
    )
    per = tipped.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("TipAmount").alias("tips"),
        money_sum("OrderValue").alias("order_value"),
        (F.count_if(F.col("TipAmount") == 0) / F.count(F.lit(1))).alias("zero_tip_share"),
    )
    rate = F.when(F.col("order_value") != 0, F.col("tips").cast("double") / F.col("order_value").cast("double"))
    return per.select("vehicle_type", "orders", "tips", "order_value", rate.alias("tip_rate"), "zero_tip_share")


def tip_rate_by_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    """Tip total relative to order value on delivered orders, per vehicle type."""
    return vehicle_tip_rates(inputs.facts(spark, root), inputs.loaded_drivers(spark, root))


def driver_restaurant_teams(facts: DataFrame, min_orders: int = 5) -> DataFrame:
    per = facts.where(F.col("DriverID").isNotNull() & F.col("RestaurantID").isNotNull()).groupBy("DriverID", "RestaurantID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("DeliveryTime").alias("avg_delivery_time"),
        money_sum("OrderValue").alias("order_value"),
    )
    return per.where(F.col("orders") >= min_orders)


def driver_restaurant_pairs(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Driver and restaurant pairs with at least ``min_orders`` orders together."""
    return driver_restaurant_teams(inputs.facts(spark, root), min_orders)


def status_vehicle_totals(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    resolved = with_vehicle(facts, drivers).withColumn("status", F.coalesce(status_key("OrderStatus"), F.lit(UNKNOWN)))
    cubed = resolved.cube("status", "vehicle_type").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("orders"), money_sum("OrderValue").alias("order_value")
    )
    return cubed.select("status", "vehicle_type", F.col("_gid").cast("int").alias("level"), "orders", "order_value")


def status_vehicle_cube(spark: SparkSession, root: str) -> DataFrame:
    """Orders and value over every combination of normalised status and vehicle type."""
    return status_vehicle_totals(inputs.facts(spark, root), inputs.loaded_drivers(spark, root))


# ---------------------------------------------------------------- customers


def customer_totals(facts: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(18,2)")
    per = facts.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(money_sum("OrderValue"), zero).alias("spend"),
        F.coalesce(money_sum("TipAmount"), zero).alias("tips"),
        F.avg(F.col("OrderValue").cast("double")).alias("avg_order_value"),
        F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order"),
    )
    return per.withColumn("active_days", F.datediff(utc_day("last_order"), utc_day("first_order")).cast("int"))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer lifetime orders, spend, tips, first and last order and active span."""
    return customer_totals(inputs.facts(spark, root))


def registration_cohorts(facts: DataFrame, customers: DataFrame) -> DataFrame:
    reg = dims.customer_registration(customers)
    dated = facts.where(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())
    joined = attach(dated, reg, "CustomerID", "inner")
    return joined.select(
        F.trunc("RegistrationDate", "month").alias("cohort_month"),
        F.trunc(utc_day("OrderDate"), "month").alias("order_month"),
        "CustomerID", "OrderValue",
    ).groupBy("cohort_month", "order_month").agg(
        F.count_distinct("CustomerID").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(money_sum("OrderValue"), F.lit(0).cast("decimal(18,2)")).alias("spend"),
    )


def customer_registration_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Orders and spend by registration month against order month, for retention."""
    return registration_cohorts(inputs.facts(spark, root), inputs.loaded_customers(spark, root))


def new_vs_returning(facts: DataFrame) -> DataFrame:
    """Per day: ordering customers, first-time customers, returning customers, first-timers' orders.

    Orders are first reduced to (customer, day) counts; a customer's first day is then a window
    over at most one row per day of the fixed time span, so a hot customer stays small.
    """
    per_day = (
        facts.where(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())
        .groupBy("CustomerID", utc_day("OrderDate").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = per_day.withColumn("_first", F.min("day").over(Window.partitionBy("CustomerID")))
    is_new = F.col("day") == F.col("_first")
    out = first.groupBy("day").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(is_new).alias("new_customers"),
        F.sum(F.when(is_new, F.col("n")).otherwise(F.lit(0))).alias("new_customer_orders"),
    )
    return out.select(
        "day", "customers", "new_customers", (F.col("customers") - F.col("new_customers")).alias("returning_customers"),
        F.col("new_customer_orders").cast("bigint").alias("new_customer_orders"),
    )


def new_vs_returning_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many ordering customers are new and how many are returning."""
    return new_vs_returning(inputs.facts(spark, root))


def early_orders(facts: DataFrame, customers: DataFrame) -> DataFrame:
    reg = dims.customer_registration(customers)
    dated = facts.where(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())
    joined = attach(dated, reg, "CustomerID", "inner").withColumn("_day", utc_day("OrderDate"))
    return joined.where(F.col("_day") < F.col("RegistrationDate")).select(
        "OrderID", "CustomerID", "OrderDate", "RegistrationDate",
        F.datediff("RegistrationDate", "_day").cast("int").alias("days_before"),
    )


def orders_before_registration(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed before the customer's registration date."""
    return early_orders(inputs.facts(spark, root), inputs.loaded_customers(spark, root))


def cuisine_mix(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One row per customer with order counts pivoted over the known cuisines plus 'other'."""
    known = ["american", "chinese", "indian", "italian", "japanese", "mexican"]
    resolved = with_cuisine(facts.where(F.col("CustomerID").isNotNull()), restaurants)
    bucket = F.when(F.col("cuisine").isin(*known), F.col("cuisine")).otherwise(F.lit("other"))
    counts = [F.count_if(bucket == F.lit(c)).alias(c) for c in known + ["other"]]
    return resolved.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("orders"), *counts)


def cuisine_mix_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Per customer order counts by cuisine, as preference features."""
    return cuisine_mix(inputs.facts(spark, root), inputs.loaded_restaurants(spark, root))


def value_histogram(facts: DataFrame) -> DataFrame:
    """Order values in ten-unit bins from 10 to 100 (100.00 in the last bin), plus below/above."""
    valued = facts.where(F.col("OrderValue").isNotNull())
    v = F.col("OrderValue")
    lo = F.floor(v / 10).cast("int") * 10
    label = (
        F.when(v < 10, F.lit("below"))
        .when(v > 100, F.lit("above"))
        .when(v >= 90, F.lit("[90,100]"))
        .otherwise(F.format_string("[%d,%d)", lo, lo + 10))
    )
    counted = valued.groupBy(label.alias("bin")).agg(F.count(F.lit(1)).alias("orders"))
    spark = facts.sparkSession
    fixed = spark.createDataFrame([(f"[{a},{a + 10})",) for a in range(10, 90, 10)] + [("[90,100]",)], "bin string")
    full = fixed.join(counted, "bin", "full_outer").select("bin", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
    total = counted.select(F.sum("orders")).scalar()
    return full.withColumn("share", F.col("orders") / total)


def order_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of order values in ten-unit bins, out-of-range values counted separately."""
    return value_histogram(inputs.facts(spark, root))


def orphan_shares(facts: DataFrame, customers: DataFrame, restaurants: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per UTC day: orders and the share whose customer, restaurant or driver id has no extract row."""
    marked = facts.where(F.col("OrderDate").isNotNull()).withColumn("day", utc_day("OrderDate"))
    for column, parent in (("CustomerID", customers), ("RestaurantID", restaurants), ("DriverID", drivers)):
        keys = parent.select(F.col(column)).where(F.col(column).isNotNull()).distinct().withColumn(f"_has_{column}", F.lit(True))
        marked = attach(marked, keys, column)
    orders = F.count(F.lit(1))

    def orphan(column):
        return F.col(column).isNotNull() & F.col(f"_has_{column}").isNull()

    return marked.groupBy("day").agg(
        orders.alias("orders"),
        (F.count_if(orphan("CustomerID")) / orders).alias("customer_orphan_share"),
        (F.count_if(orphan("RestaurantID")) / orders).alias("restaurant_orphan_share"),
        (F.count_if(orphan("DriverID")) / orders).alias("driver_orphan_share"),
    )


def orphan_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of orders whose customer, restaurant or driver id matches no extract row."""
    from .. import tables

    return orphan_shares(
        inputs.facts(spark, root), tables.dim_customers(spark, root), tables.dim_restaurants(spark, root),
        tables.dim_drivers(spark, root),
    )


def delivery_time_drift(facts: DataFrame, trailing_weeks: int = 4) -> DataFrame:
    """Per restaurant and ISO week: mean delivery time against its own trailing weeks.

    The per-week rows of one restaurant are bounded by the fixed time span, so the trailing window
    over them stays small however many orders a restaurant has.
    """
    timed = facts.where(F.col("RestaurantID").isNotNull() & F.col("OrderDate").isNotNull() & F.col("DeliveryTime").isNotNull())
    weekly = timed.groupBy("RestaurantID", F.date_trunc("week", utc_day("OrderDate")).cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("DeliveryTime").alias("_total")
    )
    w = Window.partitionBy("RestaurantID").orderBy(F.unix_date("week")).rangeBetween(-7 * trailing_weeks, -1)
    out = weekly.withColumn("_tn", F.sum("orders").over(w)).withColumn("_tt", F.sum("_total").over(w))
    out = out.withColumn("avg_delivery_time", F.col("_total") / F.col("orders")).withColumn(
        "trailing_avg_delivery_time", F.col("_tt") / F.col("_tn")
    )
    return out.select(
        "RestaurantID", "week", "orders", "avg_delivery_time", "trailing_avg_delivery_time",
        (F.col("avg_delivery_time") - F.col("trailing_avg_delivery_time")).alias("drift"),
    )


def restaurant_prep_time_drift(spark: SparkSession, root: str) -> DataFrame:
    """Weekly change of each restaurant's mean delivery time against its trailing four weeks."""
    return delivery_time_drift(inputs.facts(spark, root))


def peak_concurrent_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The greatest number of orders in progress at once in each hour, to plan how many drivers must be on duty."""
    orders = inputs.facts(spark, root).where(
        F.col("OrderDate").isNotNull() & (F.col("DeliveryTime") > 0) & ~is_status("Cancelled"))
    return hourly_peaks(orders.withColumn("done", F.timestamp_add("MINUTE", "DeliveryTime", "OrderDate")), "OrderDate", "done")


# ---------------------------------------------------------------- baskets and states


def basket_shift(facts: DataFrame) -> DataFrame:
    """Per customer with two orders or more: the first order's value and the average of all later ones.

    Everything comes from one aggregation without sorting, so a customer with very many orders is combined
    before the shuffle. Averages are computed in whole cents and round halves away from zero.
    """
    cents = (F.col("OrderValue") * 100).cast("bigint")
    per = facts.where("CustomerID is not null and OrderDate is not null").groupBy("CustomerID").agg(
        F.min(F.struct("OrderDate", "OrderID", "OrderValue")).alias("first"), (F.count(F.lit(1)) - 1).alias("later_orders"),
        F.sum(cents).alias("cents"), F.count("OrderValue").alias("valued")).where("later_orders > 0")
    first = F.col("first.OrderValue")
    per = per.withColumn("cents", F.col("cents") - F.coalesce((first * 100).cast("bigint"), F.lit(0))).withColumn(
        "valued", F.col("valued") - first.isNotNull().cast("int"))
    average = F.when(F.col("valued") > 0, F.signum("cents").cast("bigint") * F.expr("(2 * abs(cents) + valued) div (2 * nullif(valued, 0))"))
    later = (average.cast("decimal(18,0)") / 100).cast("decimal(8,2)")
    return per.select("CustomerID", first.alias("first_value"), "later_orders", later.alias("later_average"),
                      (later - first).cast("decimal(9,2)").alias("shift"))


def repeat_order_basket_shift(spark: SparkSession, root: str) -> DataFrame:
    """How each customer's average basket changes after the first order."""
    return basket_shift(inputs.facts(spark, root))


def home_state(loaded: DataFrame, key: str, address: str) -> DataFrame:
    """(key, state): the smallest state that an address of the id ends with, as in ``Oldtown, AB 12345``."""
    found = F.upper(F.regexp_extract(address, r" ([A-Za-z]{2}) [0-9]{5} *\z", 1))
    return loaded.where(F.col(key).isNotNull()).groupBy(key).agg(F.coalesce(F.min(F.when(found != "", found)), F.lit(UNKNOWN)).alias("state"))


def supply_and_demand(facts: DataFrame, customers: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per state: its customers and restaurants, orders by its customers, from its restaurants, and both."""
    homes = [home_state(customers, "CustomerID", "CustomerAddress"), home_state(restaurants, "RestaurantID", "RestaurantAddress")]
    placed = attach(facts.select("CustomerID", "RestaurantID"), homes[0].withColumnRenamed("state", "buyer"), "CustomerID")
    placed = attach(placed, homes[1].withColumnRenamed("state", "seller"), "RestaurantID")
    flows = placed.groupBy(*[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("buyer", "seller")]).agg(F.count(F.lit(1)).alias("n"))

    names = ("customers", "restaurants", "ordered", "served", "local")

    def part(rows: DataFrame, state: str, name: str, value: str) -> DataFrame:
        return rows.select(F.col(state).alias("state"), *[F.expr(value if c == name else "0").cast("bigint").alias(c) for c in names])

    parts = [part(homes[0], "state", "customers", "1"), part(homes[1], "state", "restaurants", "1"), part(flows, "buyer", "ordered", "n"),
             part(flows, "seller", "served", "n"), part(flows.where("buyer = seller"), "buyer", "local", "n")]
    return reduce(DataFrame.unionByName, parts).groupBy("state").agg(*[F.sum(c).alias(c) for c in names])


def state_supply_demand(spark: SparkSession, root: str) -> DataFrame:
    """Which states order more than their own restaurants deliver."""
    return supply_and_demand(inputs.facts(spark, root), inputs.loaded_customers(spark, root), inputs.loaded_restaurants(spark, root))
