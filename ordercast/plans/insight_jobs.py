"""Identity resolution, models and the current-state order table, as jobs over the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import accounts, forecast, identity, learning, recommend
from ..session import work_path
from ..sources.record_log import read_record_stream
from ..streaming import state_table
from . import inputs


def customer_duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of customer ids sharing a normalised email or phone, candidates for merging."""
    return identity.duplicate_pairs(tables.dim_customers(spark, root))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids grouped into identities: connected components of shared emails and phones."""
    return identity.identity_clusters(tables.dim_customers(spark, root))


def delivery_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against actual delivery minutes for the held-out orders of a trained model."""
    return learning.delivery_time_model(
        inputs.facts(spark, root), inputs.loaded_restaurants(spark, root), inputs.loaded_drivers(spark, root)
    )


def customer_segments_kmeans(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Behavioural customer segments by k-means over frequency, spend, tip rate and cuisine mix."""
    return learning.customer_segments(inputs.facts(spark, root), inputs.loaded_restaurants(spark, root), k=k)


def latest_order_state(spark: SparkSession, root: str) -> DataFrame:
    """Current-state order table: every record merged by OrderID in arrival order, later ones winning."""
    folder = work_path(spark, "order-state")
    table = f"{folder}/table"
    stream = read_record_stream(spark, f"{root.rstrip('/')}/order_records.parquet")
    state_table.run_state_query(stream, table, f"{folder}/checkpoint")
    return state_table.current_state(spark, table)


def merge_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate accounts merged into one per identity, with all orders moved to it.

    Writes the map of old to surviving ids, the merged customer dimension and the orders under surviving
    ids. Returns one row per identity with its accounts and orders.
    """
    folder = work_path(spark, "merged-accounts")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    survivors = written("account_map", accounts.surviving_ids(tables.dim_customers(spark, root)))
    customers = written("customers", accounts.merged_customers(inputs.loaded_customers(spark, root), survivors))
    orders = written("orders", accounts.moved_orders(inputs.facts(spark, root), survivors))
    moved = F.count_if(F.col("CustomerID") != F.col("placed_as"))
    totals = orders.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("orders"), moved.alias("moved_orders"))
    return customers.join(totals, "CustomerID", "left").select(
        "CustomerID", "accounts", "RegistrationDate", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "moved_orders")])


def restaurant_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Five restaurants for each customer's next order, tested on a hidden last order."""
    return recommend.recommend(inputs.facts(spark, root))


def restaurant_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each restaurant's daily orders for the coming week, and the same method tested on the last known week."""
    return forecast.forecast_demand(inputs.facts(spark, root))


# DuckDB statement of customer_duplicate_candidates over the dim_customers table.
DUPLICATE_CANDIDATES_SQL = """
WITH keys AS (
    SELECT 'email' AS kind, CASE WHEN length(lower(trim(CustomerEmail))) > 0 THEN lower(trim(CustomerEmail)) END AS key,
           CustomerID
    FROM dim_customers
    UNION
    SELECT 'phone', CASE WHEN length(p) >= 10 THEN p END, CustomerID FROM (
        SELECT CustomerID,
               CASE WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) ELSE d END AS p
        FROM (SELECT CustomerID,
                     regexp_replace(regexp_extract(CustomerPhone, '^([^xX]*)', 1), '[^0-9]', '', 'g') AS d
              FROM dim_customers)
    )
), linked AS (
    SELECT a.CustomerID AS id_a, b.CustomerID AS id_b, a.kind
    FROM keys a JOIN keys b ON a.kind = b.kind AND a.key = b.key
    WHERE a.key IS NOT NULL AND a.CustomerID < b.CustomerID
)
SELECT id_a, id_b,
       CASE WHEN bool_or(kind = 'email') AND bool_or(kind = 'phone') THEN 'both'
            WHEN bool_or(kind = 'email') THEN 'email' ELSE 'phone' END AS match_on
FROM linked GROUP BY id_a, id_b
"""
