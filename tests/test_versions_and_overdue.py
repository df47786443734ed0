"""Version history and overdue alerts against plain-Python versions of their rules."""

import datetime as dt
import itertools
import json
import os
import random

import pytest

from ordercast.functions.payload import decode_orders
from ordercast.operators.first_arrival import ARRIVAL_ORDER
from ordercast.operators.versions import order_versions
from ordercast.plans import record_reports, stream_jobs
from ordercast.spec import FACT_COLUMNS, RECORD_SCHEMA

from . import brute_force
from .test_decode_and_facts import _records

START = dt.datetime(2026, 3, 1)


def by_order(records):
    orders = {}
    for r in sorted(records, key=lambda r: (r["arrival_ts"], r["shard"], r["sequence"])):
        fields, _ = brute_force.decode(r["data"])
        if fields["OrderID"] is not None:
            orders.setdefault(fields["OrderID"], []).append((r["arrival_ts"], fields))
    return orders


def versions_of(records):
    out = []
    for order, own in by_order(records).items():
        runs = [list(g) for _, g in itertools.groupby(own, key=lambda r: tuple(r[1].values()))]
        for k, run in enumerate(runs):
            until = runs[k + 1][0][0] if k + 1 < len(runs) else None
            out.append((order, k + 1, *[run[0][1][c] for c in FACT_COLUMNS[1:]], run[0][0], until, len(run)))
    return sorted(out, key=lambda r: r[:2])


def overdue_of(records):
    out = set()
    for order, own in by_order(records).items():
        deadline = own[0][0] + dt.timedelta(minutes=60)
        heard = [f for at, f in own if at <= deadline]
        closed = any((f["OrderStatus"] or "").strip().lower() in ("delivered", "cancelled") for f in heard)
        if not closed and deadline <= max(r["arrival_ts"] for r in records):
            out.add((order, *[heard[-1][c] for c in ("CustomerID", "RestaurantID", "DriverID", "OrderStatus")], own[0][0], deadline))
    return out


@pytest.fixture(scope="module")
def log():
    """A made-up log: one order is sent in every tenth record and more, and returns to earlier states."""
    pick = random.Random(8)
    records = []
    for k in range(3000):
        order = 1 if pick.random() < 0.3 else pick.randint(2, 400)
        status = pick.choice(["Processing", "Processing", "Processing", " delivered ", "On the way", "CANCELLED", None])
        fields = {"OrderID": order, "CustomerID": pick.choice([None, 4]), "OrderStatus": "Processing" if order == 1 and k % 5 else status}
        data = b"broken" if k % 97 == 0 else json.dumps(fields).encode()
        records.append({"sequence": k, "shard": order % 3, "partition_key": str(order), "data": data, "arrival_ts": START + dt.timedelta(minutes=k // 8)})
    return records


def written(spark, records, folder):
    spark.createDataFrame([tuple(r.values()) for r in records], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_versions_of_a_made_up_log(spark, log):
    decoded = decode_orders(spark.createDataFrame([tuple(r.values()) for r in log], RECORD_SCHEMA), keep=ARRIVAL_ORDER)
    assert sorted((tuple(r) for r in order_versions(decoded).collect()), key=lambda r: r[:2]) == versions_of(log)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_whole_tables(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    records = _records(root)
    found = record_reports.order_version_history(spark, root).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == versions_of(records)
    alerts = [tuple(r) for r in stream_jobs.overdue_orders_stream(spark, root).collect()]
    assert len(alerts) == len(set(alerts)) and set(alerts) == overdue_of(records)
