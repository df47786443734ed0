"""Reports compared with plain-Python computations over the same first-arrival orders."""

import collections
import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from ordercast import tables
from ordercast.plans import inputs, order_reports, record_reports

from . import brute_force
from .test_decode_and_facts import _records


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def facts(root):
    return list(brute_force.first_arrival(_records(root)).values())


def _groups(rows, *keys):
    """Rows with non-null keys, grouped by them."""
    found = collections.defaultdict(list)
    for r in rows:
        key = tuple(r[k] for k in keys)
        if None not in key:
            found[key if len(keys) > 1 else key[0]].append(r)
    return found


def _known(rows, column):
    return [r[column] for r in rows if r[column] is not None]


def _mean(values):
    return float(sum(values)) / len(values) if values else None


def _delivered(f):
    return (f["OrderStatus"] or "").strip(" ").lower() == "delivered"


def _smallest(loaded, key, column, change=lambda v: v):
    """Per id of a loaded dimension, its smallest known value."""
    return {k: min(values) for k, rows in _groups(loaded.collect(), key).items() if (values := [change(v) for v in _known(rows, column)])}


def _category(value):
    return value.strip(" ").lower()


@pytest.fixture(scope="module")
def cuisines(spark, root):
    return _smallest(inputs.loaded_restaurants(spark, root), "RestaurantID", "CuisineType", _category)


@pytest.fixture(scope="module")
def vehicles(spark, root):
    return _smallest(inputs.loaded_drivers(spark, root), "DriverID", "DriverVehicleType", _category)


def _same(found, want, keys=1):
    """Rows equal ``want`` (key: other columns), floats up to rounding."""
    got = {tuple(r)[:keys] if keys > 1 else r[0]: tuple(r)[keys:] for r in found.collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values, strict=True):
            assert math.isclose(a, b, rel_tol=1e-9) if isinstance(b, float) else a == b, key


def test_restaurants(spark, root, facts, cuisines):
    names = _smallest(inputs.loaded_restaurants(spark, root), "RestaurantID", "RestaurantName")
    groups = _groups(facts, "RestaurantID")
    _same(order_reports.revenue_by_restaurant(spark, root), {
        k: (names.get(k), cuisines.get(k), len(rows), sum(_known(filter(_delivered, rows), "OrderValue")), sum(_known(rows, "TipAmount")),
            _mean(_known(rows, "DeliveryTime"))) for k, rows in groups.items()})
    delivered = {k: own for k, rows in groups.items() if (own := [f for f in rows if _delivered(f)])}
    totals = {k: sum(v) if (v := _known(rows, "OrderValue")) else None for k, rows in delivered.items()}
    best = sorted(totals, key=lambda k: (totals[k] is None, -(totals[k] or 0), k))[:10]
    _same(order_reports.top_restaurants_by_delivered_value(spark, root), {n + 1: (k, totals[k], len(delivered[k])) for n, k in enumerate(best)})


def test_unusual_order_values(spark, root, facts):
    # the tables hold none, so every 97th order is made five times as dear
    raised = [{**f, "OrderValue": f["OrderValue"] * (5 if f["OrderID"] % 97 == 0 else 1)} for f in facts if f["OrderValue"] is not None]
    dear = F.col("OrderValue") * F.when(F.col("OrderID") % 97 == 0, 5).otherwise(1)
    orders = inputs.facts(spark, root).withColumn("OrderValue", dear.cast("decimal(8,2)"))
    want = {}
    for k, rows in _groups(raised, "RestaurantID").items():
        values = [float(f["OrderValue"]) for f in rows]
        mean, spread = _mean(values), statistics.pstdev(values)
        if len(rows) >= 30 and spread:
            want |= {f["OrderID"]: (k, f["OrderValue"], mean, spread, z) for f in rows if abs(z := (float(f["OrderValue"]) - mean) / spread) > 3}
    assert want
    _same(order_reports.restaurant_value_outliers(orders), want)


def test_drivers_and_vehicles(spark, root, facts, vehicles):
    def times(rows):
        known = _known(rows, "DeliveryTime")
        return _mean(known), min(known, default=None), max(known, default=None)

    _same(order_reports.driver_performance(spark, root), {
        k: (vehicles.get(k), len(rows), n := sum(map(_delivered, rows)), n / len(rows), *times(rows), sum(_known(rows, "TipAmount")))
        for k, rows in _groups(facts, "DriverID").items()})
    typed = [{**f, "vehicle": vehicles.get(f["DriverID"], "unknown")} for f in facts]
    want = {}
    for k, rows in _groups([f for f in typed if f["DeliveryTime"] is not None], "vehicle").items():
        mean, least, most = times(rows)
        want[k] = (len(rows), mean, float(statistics.median(_known(rows, "DeliveryTime"))), least, most)
    _same(order_reports.delivery_time_by_vehicle_type(spark, root), want)
    want = {}
    for k, rows in _groups([f for f in typed if _delivered(f) and None not in (f["OrderValue"], f["TipAmount"])], "vehicle").items():
        tips, value = sum(_known(rows, "TipAmount")), sum(_known(rows, "OrderValue"))
        want[k] = (len(rows), tips, value, float(tips / value) if value else None, _mean([f["TipAmount"] == 0 for f in rows]))
    _same(order_reports.tip_rate_by_vehicle_type(spark, root), want)
    _same(order_reports.driver_restaurant_pairs(spark, root), {
        k: (len(rows), _mean(_known(rows, "DeliveryTime")), sum(v) if (v := _known(rows, "OrderValue")) else None)
        for k, rows in _groups(facts, "DriverID", "RestaurantID").items() if len(rows) >= 5}, keys=2)


def test_customers(spark, root, facts, cuisines):
    want, mix = {}, {}
    for k, rows in _groups(facts, "CustomerID").items():
        values, dates = _known(rows, "OrderValue"), _known(rows, "OrderDate")
        first, last = min(dates, default=None), max(dates, default=None)
        days = (last.date() - first.date()).days if dates else None
        want[k] = (len(rows), sum(values), sum(_known(rows, "TipAmount")), _mean(values), first, last, days)
        listed = ("american", "chinese", "indian", "italian", "japanese", "mexican")
        counts = collections.Counter(cuisines.get(f["RestaurantID"]) for f in rows)
        mix[k] = (len(rows), *[counts[c] for c in listed], len(rows) - sum(counts[c] for c in listed))
    _same(order_reports.customer_lifetime_value(spark, root), want)
    _same(order_reports.cuisine_mix_per_customer(spark, root), mix)


def test_registrations(spark, root, facts):
    # the tables hold no order before its customer's registration, so even ids are made to register later
    later = F.when(F.col("CustomerID") % 2 == 0, F.date_add("RegistrationDate", 400)).otherwise(F.col("RegistrationDate"))
    customers = inputs.loaded_customers(spark, root).withColumn("RegistrationDate", later)
    since = _smallest(customers, "CustomerID", "RegistrationDate")
    known = [{**f, "since": since[f["CustomerID"]], "day": f["OrderDate"].date()} for f in facts if f["CustomerID"] in since and f["OrderDate"]]
    early = {f["OrderID"]: (f["CustomerID"], f["OrderDate"], f["since"], (f["since"] - f["day"]).days) for f in known if f["day"] < f["since"]}
    assert early
    _same(order_reports.early_orders(inputs.facts(spark, root), customers), early)
    months = [{**f, "cohort": f["since"].replace(day=1), "month": f["day"].replace(day=1)} for f in known]
    _same(order_reports.registration_cohorts(inputs.facts(spark, root), customers), {
        k: (len({f["CustomerID"] for f in rows}), len(rows), sum(_known(rows, "OrderValue"))) for k, rows in _groups(months, "cohort", "month").items()}, keys=2)


def test_days(spark, root, facts, cuisines):
    dated = [{**f, "day": f["OrderDate"].date(), "cuisine": cuisines.get(f["RestaurantID"], "unknown")} for f in facts if f["OrderDate"]]
    _same(order_reports.revenue_by_cuisine_daily(spark, root), {
        k: (len(rows), sum(v) if (v := _known(rows, "OrderValue")) else None, len(set(_known(rows, "RestaurantID"))))
        for k, rows in _groups(dated, "day", "cuisine").items()}, keys=2)
    parents = {c: {r[c] for r in table(spark, root).select(c).collect()} for c, table in (
        ("CustomerID", tables.dim_customers), ("RestaurantID", tables.dim_restaurants), ("DriverID", tables.dim_drivers))}
    _same(order_reports.orphan_share_daily(spark, root), {
        k: (len(rows), *[sum(v not in ids for v in _known(rows, c)) / len(rows) for c, ids in parents.items()]) for k, rows in _groups(dated, "day").items()})


def test_repeated_records(spark, root):
    orders = collections.defaultdict(list)
    for r in sorted(_records(root), key=lambda r: (r["arrival_ts"], r["shard"], r["sequence"])):
        order = brute_force.decode(r["data"])[0]
        if order["OrderID"] is not None:
            orders[order["OrderID"]].append((r, order))
    repeats, conflicts = {}, {}
    for k, rows in orders.items():
        states = {order["OrderStatus"] for _, order in rows}
        first, last = rows[0], rows[-1]
        span = last[0]["arrival_ts"] - first[0]["arrival_ts"]
        if len(rows) > 1:
            repeats[k] = (len(rows), len({r["data"] for r, _ in rows}), len(states - {None}), first[0]["arrival_ts"], last[0]["arrival_ts"], int(span.total_seconds()))
        if len(states) > 1:
            conflicts[k] = (len(rows), first[1]["OrderStatus"], last[1]["OrderStatus"], first[1]["TipAmount"], last[1]["TipAmount"], len(states))
    _same(record_reports.duplicate_record_report(spark, root), repeats)
    _same(record_reports.status_change_conflicts(spark, root), conflicts)
