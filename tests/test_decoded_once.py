"""Payloads are decoded no more often than needed, and records are cached once."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ordercast.functions import payload
from ordercast.operators import learning
from ordercast.operators.first_arrival import first_arrival_orders
from ordercast.plans import order_reports, stream_jobs
from ordercast.sources.record_log import read_records
from ordercast.spec import RECORD_SCHEMA
from ordercast.streaming.ingest import OrderIngest

ORDER = {"OrderID": 7, "CustomerID": 1, "RestaurantID": 2, "DriverID": 3, "OrderDate": "2026-03-01T12:00:00", "DeliveryTime": 30,
         "OrderValue": 20.5, "DeliveryFee": 2.5, "TipAmount": 1.0, "OrderStatus": "Delivered"}


def made_up_records(spark, count=120):
    """Made-up orders; the payload of every tenth has no OrderID."""
    rows = []
    for k in range(count):
        order = ORDER | {"OrderID": k, "CustomerID": k % 20, "RestaurantID": k % 5, "DriverID": k % 4, "DeliveryTime": 20 + k % 30}
        if k % 10 == 0:
            del order["OrderID"]
        rows.append((k, k % 8, str(k), json.dumps(order).encode(), dt.datetime(2026, 3, 1, 12, k // 60, k % 60)))
    return spark.createDataFrame(rows, "sequence bigint, shard int, partition_key string, data binary, arrival_ts timestamp").select(RECORD_SCHEMA.names)


def counted(spark, records):
    """``records``, and how often a payload was read from them."""
    reads = spark.sparkContext.accumulator(0)

    def read(data):
        reads.add(1)
        return bytes(data)

    return records.withColumn("data", F.udf(read, "binary").asNondeterministic()("data")), reads


def test_usual_payloads_are_parsed_once_and_others_as_before(spark):
    # made-up payloads, many of them damaged on purpose
    usual = json.dumps(ORDER)
    texts = [usual, usual.replace("Delivered", "On the way"), usual.replace("}", ', "Notes": {"a": 1}}'), usual + "  "]
    changed = [{"OrderStatus": v} for v in (True, None, 5, "true", "", {"a": 1}, "NaN")] + [{"OrderDate": v} for v in (1772366400, "1772366400", None, "soon")]
    changed += [{"OrderID": "7"}, {"OrderValue": "20.5"}, {"TipAmount": None}, {"Notes": "a]b"}]
    others = [json.dumps(ORDER | c) for c in changed] + [usual.replace('"Delivered"', v) for v in ("NaN", "Infinity", "INF", "-Infinity")]
    others += [usual + tail for tail in ("]", "] {}", ", {}", "x", "}", usual)] + ["", "null", "[]", f"[{usual}]", usual[:-1], usual.replace("OrderID", "orderID")]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts + others)], "k int, text string")
    found = payload.with_order(rows, "text", "quick").select("k", "quick", payload.parsed_payload(F.col("text")).alias("full")).collect()
    for row in found:
        assert (row.quick is None) == (row.full is None), row
        assert row.quick is None or tuple(row.quick)[:10] == tuple(row.full)[:10], row
        assert row.k >= len(texts) or row.quick.fields is None


def test_ingest_caches_each_record_once(spark, scratch, monkeypatch):
    log, kept = f"{scratch}/log", []
    made_up_records(spark).coalesce(1).write.parquet(log)
    keep = OrderIngest._keep
    monkeypatch.setattr(OrderIngest, "_keep", lambda self, df: kept.append(df.columns) or keep(self, df))
    stream_jobs.run_ingest(spark, scratch, log=log)
    assert sum("partition_key" in columns for columns in kept) == 1


def test_segments_decode_each_record_once(spark):
    restaurants = spark.createDataFrame([(k, "thai") for k in range(5)], "RestaurantID bigint, CuisineType string")
    records, reads = counted(spark, made_up_records(spark))
    assert learning.customer_segments(first_arrival_orders(records), restaurants, k=2).count() == 18
    assert reads.value == 120


def test_delivery_model_decodes_each_record_once(spark):
    restaurants = spark.createDataFrame([(k, "thai") for k in range(5)], "RestaurantID bigint, CuisineType string")
    drivers = spark.createDataFrame([(k, "bike") for k in range(4)], "DriverID bigint, DriverVehicleType string")
    records, reads = counted(spark, made_up_records(spark))
    assert learning.delivery_time_model(first_arrival_orders(records), restaurants, drivers).count() > 0
    assert reads.value == 120


def test_customer_sketches_of_small_restaurants_are_small(spark):
    facts = spark.range(3000).selectExpr("id % 1000 AS RestaurantID", "id AS CustomerID")
    found = order_reports.distinct_customers_approx(facts)
    assert {(r.orders, r.approx_customers) for r in found.collect()} == {(3, 3.0)}
    # registers for every restaurant would be columns of the aggregate: over a thousand numbers each
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()


def test_recovery_decodes_each_record_once(spark, scratch):
    log = f"{scratch}/log"
    made_up_records(spark).coalesce(1).write.parquet(log)
    paths = stream_jobs.run_ingest(spark, scratch, log=log)
    records, reads = counted(spark, read_records(spark, log))
    assert sorted(r.OrderID for r in stream_jobs.recover_orders(spark, records, paths).collect()) == list(range(0, 120, 10))
    assert reads.value == 120
