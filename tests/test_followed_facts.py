"""Results that follow the fact table, and the order table merged from changes. All rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F
from ordercast.operators.identity import identity_clusters
from ordercast.spec import FACT_ORDERS
from ordercast.streaming.ingest import deliver

START = dt.datetime(2026, 3, 1, 12, 1)


def _facts(spark, rows):
    """Orders from (OrderID, CustomerID, minutes after START)."""
    full = [(o, c, 1, 1, START + dt.timedelta(minutes=m), 20, None, None, None, "Delivered") for o, c, m in rows]
    return spark.createDataFrame(full, FACT_ORDERS.schema).withColumn("OrderValue", F.lit(2).cast("decimal(8,2)"))


def _deliver(spark, fact, mb, rows):
    deliver(_facts(spark, rows).withColumn("batch_id", F.lit(mb).cast("bigint")).withColumn("mb", F.lit(mb).cast("bigint")), fact)


def test_one_email_shared_by_most_accounts(spark):
    rows = [(k, "all@example.test" if k % 3 else f"own{k}@example.test", None) for k in range(3000)]
    customers = spark.createDataFrame(rows, "CustomerID bigint, CustomerEmail string, CustomerPhone string")
    found = identity_clusters(customers).collect()
    assert len(found) == 2000 and {(r.cluster_id, r.cluster_size) for r in found} == {(1, 2000)}
