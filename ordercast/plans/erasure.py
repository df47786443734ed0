"""Erasing customers from the record log and everything made from it, while their orders still count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encode import order_json
from ..functions.payload import decode_for_quarantine, decode_orders
from ..operators.dimensions import load_dimension
from ..operators.first_arrival import first_arrival_orders
from ..operators.keys import attach
from ..spec import DIM_CUSTOMERS, FACT_COLUMNS, RECORD_SCHEMA

_ENVELOPE = tuple(f.name for f in RECORD_SCHEMA.fields)


def erased_records(records: DataFrame, requests: DataFrame) -> DataFrame:
    """The record log without the customers of ``requests`` (CustomerID).

    All records of a partition key that ever named such a customer lose their customer id, and so do records
    without a readable one, whose text may hide it. They keep only the declared order fields, so notes are
    erased too. All other records keep their bytes.
    """
    asked = requests.select("CustomerID").where("CustomerID is not null").distinct()
    decoded = decode_orders(records, keep=_ENVELOPE)
    named = decode_orders(records, keep=("partition_key",)).select("partition_key", "CustomerID").join(asked, "CustomerID", "left_semi")
    # joined with equal nulls, as records without a key may name a customer too
    keys = named.select(F.struct("partition_key").alias("_key")).distinct().withColumn("_named", F.lit(True))
    found = attach(decoded.withColumn("_key", F.struct("partition_key")), keys, "_key")
    rest = order_json([c for c in FACT_COLUMNS if c != "CustomerID"]).cast("binary")
    rewritten = F.col("_named").isNotNull() | F.col("CustomerID").isNull()
    return found.select(*[F.when(rewritten, rest).otherwise(F.col(c)).alias(c) if c == "data" else c for c in _ENVELOPE])


def erase_customers(spark: SparkSession, records: DataFrame, customers: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Write the log, the customer dimension, the orders and both quarantines anew without the requested customers.

    Orders and quarantined records are taken from the new log, so nothing erased there can be left in them.
    Running this again on its own results changes nothing. Returns the new log.
    """
    erased_records(records, requests).write.parquet(f"{folder}/records")
    log = spark.read.parquet(f"{folder}/records")
    first_arrival_orders(log).write.parquet(f"{folder}/orders")
    decode_for_quarantine(log).where("reason is not null").drop(*FACT_COLUMNS).write.parquet(f"{folder}/quarantined-records")
    loaded, rejected = load_dimension(customers.join(requests, "CustomerID", "left_anti"), DIM_CUSTOMERS)
    loaded.write.parquet(f"{folder}/customers")
    rejected.write.parquet(f"{folder}/quarantined-customers")
    return log.select("shard", "sequence", "partition_key", "arrival_ts", "data")
