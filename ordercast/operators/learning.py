"""Models over the fact table with Spark ML: delivery-time regression and customer segments.

Features are built with grouped aggregations and joins (restaurant and driver histories as
target means from the training split only), then fed to distributed Spark ML estimators.
Splits are by a hash of OrderID, so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.normalize import utc_hour
from ..session import cut_lineage
from .dimensions import driver_vehicle, restaurant_cuisine
from .keys import attach

PLAUSIBLE_MINUTES = (1, 240)


def _held_out(df: DataFrame, share_percent: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("OrderID")), F.lit(100)) < share_percent


def delivery_features(facts: DataFrame, restaurants: DataFrame, drivers: DataFrame, test_percent: int = 20,
                      seed: int = 7, plausible_minutes: tuple[float, float] = PLAUSIBLE_MINUTES) -> DataFrame:
    rows = facts.where(F.col("DeliveryTime").isNotNull() & F.col("OrderDate").isNotNull() & F.col("OrderValue").isNotNull())
    # a restaurant or driver may hold a large share of all orders
    rows = attach(attach(rows, driver_vehicle(drivers), "DriverID"), restaurant_cuisine(restaurants), "RestaurantID")
    rows = rows.select(
        "OrderID", "RestaurantID", "DriverID", F.col("DeliveryTime").cast("double").alias("label"),
        F.coalesce("vehicle_type", F.lit("unknown")).alias("vehicle_type"),
        F.coalesce("cuisine", F.lit("unknown")).alias("cuisine"),
        utc_hour("OrderDate").alias("hour"), F.col("OrderValue").cast("double").alias("order_value"),
        _held_out(facts, test_percent, seed).alias("held_out"),
    )
    # the means below read the rows again, which would decode every order anew
    rows = cut_lineage(rows)
    lo, hi = plausible_minutes
    train = rows.where(~F.col("held_out") & F.col("label").between(lo, hi))
    overall = train.select(F.avg("label")).scalar()
    r_mean = train.groupBy("RestaurantID").agg(F.avg("label").alias("restaurant_mean"), F.count(F.lit(1)).alias("_rn"))
    d_mean = train.groupBy("DriverID").agg(F.avg("label").alias("driver_mean"), F.count(F.lit(1)).alias("_dn"))
    # shrink sparse histories towards the overall mean
    prior = 10.0
    out = attach(attach(rows, r_mean, "RestaurantID"), d_mean, "DriverID")
    out = out.withColumn(
        "restaurant_mean",
        (F.coalesce(F.col("restaurant_mean") * F.col("_rn"), F.lit(0.0)) + overall * prior) / (F.coalesce(F.col("_rn"), F.lit(0)) + prior),
    ).withColumn(
        "driver_mean",
        (F.coalesce(F.col("driver_mean") * F.col("_dn"), F.lit(0.0)) + overall * prior) / (F.coalesce(F.col("_dn"), F.lit(0)) + prior),
    ).withColumn("hour_sin", F.sin(F.col("hour") * 2 * 3.141592653589793 / 24)).withColumn(
        "hour_cos", F.cos(F.col("hour") * 2 * 3.141592653589793 / 24)
    )
    return out.drop("_rn", "_dn")


def delivery_time_model(facts: DataFrame, restaurants: DataFrame, drivers: DataFrame, seed: int = 7,
                        plausible_minutes: tuple[float, float] = PLAUSIBLE_MINUTES) -> DataFrame:
    """Train on the training split, score every held-out order: OrderID, actual and predicted minutes.

    Delivery times outside ``plausible_minutes`` (both ends included) are treated as data errors in training.
    Held-out orders are scored whatever their delivery time.
    """
    # every step of the training reads the features
    data = cut_lineage(delivery_features(facts, restaurants, drivers, seed=seed, plausible_minutes=plausible_minutes))
    lo, hi = plausible_minutes
    train = data.where(~F.col("held_out") & F.col("label").between(lo, hi))
    test = data.where(F.col("held_out"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["vehicle_type", "cuisine"], outputCols=["_vi", "_ci"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_vi", "_ci"], outputCols=["_vv", "_cv"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["restaurant_mean", "driver_mean", "hour_sin", "hour_cos", "order_value", "_vv", "_cv"],
            outputCol="features", handleInvalid="keep",
        ),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=seed),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "OrderID", "RestaurantID", "DriverID", "vehicle_type", "hour",
        F.col("label").cast("int").alias("delivery_time"), F.col("prediction").alias("predicted_delivery_time"),
    )


def customer_features(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per customer: orders, spend, tip rate and cuisine shares."""
    from ..plans.order_reports import cuisine_mix

    mix = cuisine_mix(facts, restaurants)
    money = facts.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.coalesce(F.sum(F.col("OrderValue").cast("double")), F.lit(0.0)).alias("spend"),
        F.coalesce(F.sum(F.col("TipAmount").cast("double")), F.lit(0.0)).alias("tips"),
    )
    cuisines = ["american", "chinese", "indian", "italian", "japanese", "mexican", "other"]
    out = mix.join(money, "CustomerID").withColumn(
        "tip_rate", F.when(F.col("spend") > 0, F.col("tips") / F.col("spend")).otherwise(F.lit(0.0))
    )
    for c in cuisines:
        out = out.withColumn(f"{c}_share", F.col(c) / F.col("orders"))
    return out.select("CustomerID", "orders", "spend", "tip_rate", *[f"{c}_share" for c in cuisines])


def customer_segments(facts: DataFrame, restaurants: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """k-means segments over standardised behaviour features; one row per customer."""
    # the features read the orders several times, and every round of the clustering reads the features
    orders = cut_lineage(facts.select("CustomerID", "RestaurantID", "OrderValue", "TipAmount"))
    feats = cut_lineage(customer_features(orders, restaurants))
    inputs = [c for c in feats.columns if c != "CustomerID"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("CustomerID", "segment", *inputs)
