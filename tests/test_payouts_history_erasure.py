"""Payouts, dimension versions, erasure, the strict fact load, baskets and states, against plain-Python versions."""

import collections
import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ordercast import tables
from ordercast.functions.payload import decode_orders
from ordercast.operators.first_arrival import first_arrival_orders
from ordercast.plans import dimension_history, erasure, inputs, order_reports, payouts
from ordercast.spec import DIM_DRIVERS, FACT_COLUMNS, FACT_ORDERS

from . import brute_force
from .test_decode_and_facts import _records


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def decoded(root):
    rows = sorted(_records(root), key=lambda r: (r["arrival_ts"], r["shard"], r["sequence"]))
    return [(r, brute_force.decode(r["data"])[0]) for r in rows]


@pytest.fixture(scope="module")
def facts(root):
    return list(brute_force.first_arrival(_records(root)).values())


def _owed(order):
    if (order["OrderStatus"] or "").strip(" ").lower() != "delivered":
        return {}
    owed = {("restaurant", order["RestaurantID"]): order["OrderValue"] or 0, ("driver", order["DriverID"]): order["TipAmount"] or 0}
    return {payee: amount for payee, amount in owed.items() if amount}


def test_payouts_booked_in_steps(spark, root, decoded, scratch):
    days = collections.defaultdict(dict)
    for record, order in decoded:
        if order["OrderID"] is not None:
            days[record["arrival_ts"].date()][order["OrderID"]] = order
    booked, want = collections.defaultdict(dict), set()
    for day in sorted(days):
        for key, order in days[day].items():
            owed = _owed(order)
            for payee in owed.keys() | booked[key].keys():
                change = owed.get(payee, 0) - booked[key].get(payee, 0)
                if change:
                    want.add((key, day, *payee, change))
            booked[key] = owed
    records = tables.order_records(spark, root)
    payouts.book_payouts(spark, records, scratch, through=sorted(days)[len(days) // 2])
    early = {tuple(r) for r in payouts.ledger_entries(spark, scratch).collect()}
    assert early and early < want
    for _ in range(2):  # the second time adds nothing
        payouts.book_payouts(spark, records, scratch)
        found = [tuple(r) for r in payouts.ledger_entries(spark, scratch).collect()]
        assert len(found) == len(want) and set(found) == want


def test_payouts_of_an_empty_log(spark, scratch):
    payouts.book_payouts(spark, spark.createDataFrame([], "sequence bigint, shard int, partition_key string, data binary, arrival_ts timestamp"), scratch)
    assert payouts.ledger_entries(spark, scratch).count() == 0


def test_dimension_versions(spark, scratch):
    def extract(*rows):  # made-up drivers
        return spark.createDataFrame([(k, name, None, vehicle, None, None) for k, name, vehicle in rows], DIM_DRIVERS.schema)

    first, middle, last = dt.date(2026, 3, 1), dt.date(2026, 3, 10), dt.date(2026, 3, 20)
    loads = [(first, extract((1, "Ada", "bike"), (2, "Bo", None), (3, None, None), (None, "x", None))),
             (middle, extract((1, "Ada", "car"), (3, None, None), (4, "Di", None))),
             (last, extract((1, "Ada", "car"), (2, "Bo", None), (4, "Di", "bike"))),
             (middle, extract((9, "loaded before", None))), (last, extract((9, "loaded before", None)))]
    for day, rows in loads:
        dimension_history.load_extract(spark, scratch, rows, DIM_DRIVERS, day)
    known = dimension_history.versions(spark, scratch)
    found = {(r.DriverID, r.DriverVehicleType, r.valid_from.date(), r.valid_to and r.valid_to.date()) for r in known.collect()}
    assert found == {(1, "bike", first, middle), (1, "car", middle, None), (2, None, first, middle), (2, None, last, None),
                     (3, None, first, last), (4, None, middle, last), (4, "bike", last, None)}
    times = [(1, dt.datetime(2026, 3, 10)), (1, dt.datetime(2026, 3, 9, 23, 59)), (2, dt.datetime(2026, 3, 15)), (4, None), (1, dt.datetime(2026, 2, 1))]
    placed = spark.createDataFrame(times, "DriverID bigint, OrderDate timestamp")
    counts = {(r.DriverID, r.valid_from.date()): r.orders for r in dimension_history.orders_by_version(placed, known, "DriverID").collect()}
    assert len(counts) == 7 and {k: n for k, n in counts.items() if n} == {(1, first): 1, (1, middle): 1}


def test_erased_customers_are_gone_and_orders_still_count(spark, root, decoded, scratch):
    asked = {c for c in range(2000) if c % 10 == 1}
    requests = spark.createDataFrame([(c,) for c in asked], "CustomerID bigint")
    records = tables.order_records(spark, root)
    log = erasure.erase_customers(spark, records, tables.dim_customers(spark, root), requests, scratch)
    keys = {r["partition_key"] for r, order in decoded if order["CustomerID"] in asked}
    before = {(r["shard"], r["sequence"]): (r, order) for r, order in decoded}
    after = log.collect()
    assert len(after) == len(decoded)
    for r in after:
        old, order = before[r.shard, r.sequence]
        if old["partition_key"] in keys or order["CustomerID"] is None:
            assert brute_force.decode(r.data)[0] == {**order, "CustomerID": None}
        else:
            assert r.data == old["data"]
    assert decode_orders(log).join(requests, "CustomerID").isEmpty()
    rest = [c for c in FACT_COLUMNS if c != "CustomerID"]
    old, new = first_arrival_orders(records).select(*rest), spark.read.parquet(f"{scratch}/orders").select(*rest)
    assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()
    for table in ("customers", "orders"):
        assert spark.read.parquet(f"{scratch}/{table}").join(requests, "CustomerID").isEmpty()
    again = erasure.erased_records(spark.read.parquet(f"{scratch}/records"), requests).select(*log.columns)
    assert again.exceptAll(log).isEmpty()


def test_basket_shift(spark, root, facts):
    per = collections.defaultdict(list)
    for f in facts:
        if f["CustomerID"] is not None and f["OrderDate"] is not None:
            per[f["CustomerID"]].append(f)
    want = {}
    for customer, rows in per.items():
        first, *later = [f["OrderValue"] for f in sorted(rows, key=lambda f: (f["OrderDate"], f["OrderID"]))]
        if later:
            known = [v for v in later if v is not None]
            mean = (sum(known) / len(known)).quantize(Decimal("0.01"), ROUND_HALF_UP) if known else None
            want[customer] = (first, len(later), mean, None if None in (first, mean) else mean - first)
    found = {r.CustomerID: tuple(r)[1:] for r in order_reports.repeat_order_basket_shift(spark, root).collect()}
    assert found == want


def test_states(spark, root, facts):
    def homes(loaded, key, address):
        named = collections.defaultdict(set)
        for r in loaded.collect():
            at = re.search(r" ([A-Za-z]{2}) [0-9]{5} *\Z", r[address] or "")
            named[r[key]] |= {at[1].upper()} if at else set()
        return {k: min(v, default="unknown") for k, v in named.items()}

    buyers = homes(inputs.loaded_customers(spark, root), "CustomerID", "CustomerAddress")
    sellers = homes(inputs.loaded_restaurants(spark, root), "RestaurantID", "RestaurantAddress")
    want = collections.defaultdict(lambda: [0] * 5)
    for column, known in enumerate((buyers, sellers)):
        for state in known.values():
            want[state][column] += 1
    for f in facts:
        buyer, seller = buyers.get(f["CustomerID"], "unknown"), sellers.get(f["RestaurantID"], "unknown")
        want[buyer][2] += 1
        want[seller][3] += 1
        want[buyer][4] += buyer == seller
    assert {r.state: list(r)[1:] for r in order_reports.state_supply_demand(spark, root).collect()} == dict(want)
