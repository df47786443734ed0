"""Merged accounts, recovered orders, recommendations and forecasts against plain-Python versions and their laws."""

import collections
import datetime as dt
import os
import random
import re

import pytest

from ordercast import tables
from ordercast.operators.forecast import forecast_demand
from ordercast.operators.identity import identity_clusters
from ordercast.operators.recommend import recommend
from ordercast.plans import inputs, insight_jobs, stream_jobs
from ordercast.spec import FACT_COLUMNS
from ordercast.streaming.ingest import read_fact

from . import brute_force
from .test_decode_and_facts import _records


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_merged_accounts(spark, root):
    customers = {r.CustomerID for r in tables.dim_customers(spark, root).collect()}
    survivor = {k: k for k in customers} | {r.CustomerID: r.cluster_id for r in identity_clusters(tables.dim_customers(spark, root)).collect()}
    dates = collections.defaultdict(list)
    for r in inputs.loaded_customers(spark, root).where("RegistrationDate is not null").collect():
        dates[survivor[r.CustomerID]].append(r.RegistrationDate)
    orders = collections.Counter(f["CustomerID"] for f in brute_force.first_arrival(_records(root)).values())
    expected = {}
    for k in set(survivor.values()):
        own = [c for c in customers if survivor[c] == k]
        expected[k] = (len(own), min(dates[k], default=None), sum(orders[c] for c in own), sum(orders[c] for c in own if c != k))
    found = insight_jobs.merge_customer_accounts(spark, root).collect()
    assert len(found) == len(expected) and {r[0]: tuple(r)[1:] for r in found} == expected


def test_recovered_orders(spark, root):
    records = _records(root)
    first, expected = brute_force.first_arrival(records), {}
    for r in sorted(records, key=lambda r: (r["arrival_ts"], r["shard"], r["sequence"])):
        fields, _ = brute_force.decode(r["data"])
        key = r["partition_key"]
        if fields["OrderID"] is None and any(v is not None for v in fields.values()) and re.fullmatch("0|-?[1-9][0-9]*", key) and abs(int(key)) < 2**63:
            if int(key) not in first:
                expected.setdefault(int(key), (int(key), *[fields[c] for c in FACT_COLUMNS[1:]]))
    paths = stream_jobs.run_ingest(spark, root)
    before = read_fact(spark, paths.fact).count()
    log = tables.order_records(spark, root)
    found = stream_jobs.recover_orders(spark, log, paths).collect()
    assert {r.OrderID: tuple(r) for r in found} == expected and len(found) == len(expected)
    assert stream_jobs.recover_orders(spark, log, paths).count() == 0
    assert read_fact(spark, paths.fact).count() == before + len(expected)


def made_up_orders(spark, customers=300, seed=1):
    """Customers with favourites among 40 restaurants; the popular ones have small ids."""
    pick = random.Random(seed)
    rows = []
    for c in range(customers):
        favourites = [pick.randint(0, 39) for _ in range(3)]
        for _ in range(pick.randint(1, 15)):
            place = pick.choice(favourites) if pick.random() < 0.6 else min(int(pick.expovariate(0.15)), 39)
            day = pick.randint(0, 29)
            if (dt.date(2026, 3, 1) + dt.timedelta(days=day)).weekday() < 5 and pick.random() < 0.5:
                continue  # fewer orders on working days
            rows.append((len(rows), c, place, dt.datetime(2026, 3, 1) + dt.timedelta(days=day, minutes=pick.randint(0, 1439))))
    return rows, spark.createDataFrame(rows, "OrderID bigint, CustomerID bigint, RestaurantID bigint, OrderDate timestamp")


def check_recommendations(rows, found):
    by = collections.defaultdict(list)
    for order, customer, place, at in rows:
        by[customer].append((at, order, place))
    hidden = {c: max(own)[2] for c, own in by.items() if len(own) > 1}
    learned = collections.Counter(p for c, own in by.items() for _, _, p in (sorted(own)[:-1] if len(own) > 1 else own))
    top = sorted(learned, key=lambda p: (-learned[p], p))[:5]
    lists = collections.defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        assert r.hit == (r.RestaurantID == hidden[r.CustomerID]) and r.RestaurantID in learned
        lists[r.CustomerID].append(r)
    assert lists.keys() == hidden.keys()
    for own in lists.values():
        assert [r["rank"] for r in own] == list(range(1, min(5, len(learned)) + 1)) and len({r.RestaurantID for r in own}) == len(own)
        assert [r.score for r in own] == sorted((r.score for r in own), reverse=True)
    return sum(r.hit for r in found), sum(p in top for p in hidden.values())


def test_recommendations(spark, root):
    rows, orders = made_up_orders(spark)
    found = recommend(orders).collect()
    hits, plain = check_recommendations(rows, found)
    assert hits > 1.1 * plain  # favourites are found, not just popular places
    facts = [(f["OrderID"], f["CustomerID"], f["RestaurantID"], f["OrderDate"]) for f in brute_force.first_arrival(_records(root)).values()]
    hits, plain = check_recommendations([f for f in facts if None not in f], insight_jobs.restaurant_recommendations(spark, root).collect())
    assert hits >= 0.9 * plain


def test_hidden_orders_do_not_affect_recommendations(spark):
    rows, orders = made_up_orders(spark, 60)
    last = {}
    for row in rows:
        last[row[1]] = max(last.get(row[1], row), row, key=lambda r: (r[3], r[0]))
    counts = collections.Counter(r[1] for r in rows)
    other = [(o, c, 39 if last[c][0] == o and counts[c] > 1 else p, at) for o, c, p, at in rows]
    again = recommend(spark.createDataFrame(other, orders.schema))
    assert {tuple(r)[:4] for r in recommend(orders).collect()} == {tuple(r)[:4] for r in again.collect()}


def check_forecast(rows, found):
    days = collections.Counter((place, at.date()) for _, _, place, at in rows)
    first, latest = min(d for _, d in days), max(d for _, d in days)
    places = {p for p, _ in days}
    every = {(p, latest + dt.timedelta(days=k)) for p in places for k in range(-6, 8)}
    assert {(r.RestaurantID, r.day) for r in found} == every and len(found) == len(every)
    train = latest - dt.timedelta(days=7)
    error = plain = 0
    for r in found:
        assert r.forecast >= 0 and r.actual == (days[r.RestaurantID, r.day] if r.day <= latest else None)
        if r.day <= latest:
            mean = sum(n for (p, d), n in days.items() if p == r.RestaurantID and d <= train) / max((train - first).days + 1, 1)
            error, plain = error + abs(r.forecast - r.actual), plain + abs(mean - r.actual)
    return error, plain


def test_forecast(spark, root):
    rows, orders = made_up_orders(spark, 2000)
    error, plain = check_forecast(rows, forecast_demand(orders).collect())
    assert error < 0.99 * plain  # the rhythm of the week is learned
    facts = [(f["OrderID"], f["CustomerID"], f["RestaurantID"], f["OrderDate"]) for f in brute_force.first_arrival(_records(root)).values()]
    error, plain = check_forecast([f for f in facts if f[2] is not None and f[3]], insight_jobs.restaurant_demand_forecast(spark, root).collect())
    assert error <= 1.05 * plain
    assert forecast_demand(orders.limit(0)).count() == 0
    assert forecast_demand(orders.where("OrderID = 0")).count() == 14
