"""Order reports compared with plain-Python computations over the same first-arrival facts."""

import collections
import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from ordercast.plans import order_reports, record_reports, sequences

from . import brute_force
from .test_decode_and_facts import _records


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def facts(root):
    return list(brute_force.first_arrival(_records(root)).values())


def _by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_orders_by_status(spark, root, facts):
    want = collections.defaultdict(lambda: [0, None])
    for f in facts:
        w = want[f["OrderStatus"]]
        w[0] += 1
        if f["OrderValue"] is not None:
            w[1] = (w[1] or Decimal(0)) + f["OrderValue"]
    got = {r.OrderStatus: (r.orders, r.order_value) for r in order_reports.orders_by_status(spark, root).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}


def _customer_orders(facts):
    per = collections.defaultdict(list)
    for f in facts:
        if f["CustomerID"] is not None and f["OrderDate"] is not None:
            per[f["CustomerID"]].append(f)
    for rows in per.values():
        rows.sort(key=lambda f: (f["OrderDate"], f["OrderID"]))
    return per


def test_repeat_interval_and_running_spend(spark, root, facts):
    per = _customer_orders(facts)
    gaps, running = {}, {}
    for cust, rows in per.items():
        spend = tips = Decimal(0)
        for i, f in enumerate(rows):
            spend += f["OrderValue"] or 0
            tips += f["TipAmount"] or 0
            running[f["OrderID"]] = (i + 1, spend, tips)
            if i:
                prev = rows[i - 1]
                gaps[f["OrderID"]] = (prev["OrderID"], int((f["OrderDate"] - prev["OrderDate"]).total_seconds()), i + 1)
    got = {r.OrderID: (r.previous_order_id, r.gap_seconds, r.order_number)
           for r in sequences.customer_repeat_interval(spark, root).collect()}
    assert got == gaps
    got = {r.OrderID: (r.order_number, r.cumulative_spend, r.cumulative_tips)
           for r in sequences.running_spend_per_customer(spark, root).collect()}
    assert got == running


def _sessions(rows, gap):
    out = []
    for f in rows:
        if out and (f["OrderDate"] - out[-1][-1]["OrderDate"]) < gap:
            out[-1].append(f)
        else:
            out.append([f])
    return out


def test_sessions(spark, root, facts):
    per = collections.defaultdict(list)
    for f in facts:
        if f["DriverID"] is not None and f["OrderDate"] is not None:
            per[f["DriverID"]].append(f)
    want = {}
    gap = dt.timedelta(minutes=45)
    for d, rows in per.items():
        rows.sort(key=lambda f: (f["OrderDate"], f["OrderID"]))
        for s in _sessions(rows, gap):
            values = [f["OrderValue"] for f in s if f["OrderValue"] is not None]
            end = s[-1]["OrderDate"] + gap
            want[(d, s[0]["OrderDate"])] = (end, len(s), sum(values) if values else None,
                                           int((end - s[0]["OrderDate"]).total_seconds() // 60))
    got = {(r.DriverID, r.session_start): (r.session_end, r.orders, r.order_value, r.minutes)
           for r in sequences.driver_activity_sessions(spark, root).collect()}
    assert got == want

    per = _customer_orders(facts)
    gap = dt.timedelta(minutes=30)
    want = {}
    for c, rows in per.items():
        for s in _sessions(rows, gap):
            want[(c, s[0]["OrderDate"])] = (len(s), len({f["RestaurantID"] for f in s if f["RestaurantID"] is not None}))
    got = {(r.CustomerID, r.session_start): (r.orders, r.restaurants)
           for r in sequences.customer_order_sessions(spark, root).collect()}
    assert got == want


def _ntile(ordered_ids, buckets=5):
    n = len(ordered_ids)
    q, r = divmod(n, buckets)
    out, pos = {}, 0
    for b in range(buckets):
        size = q + (1 if b < r else 0)
        for cid in ordered_ids[pos:pos + size]:
            out[cid] = b + 1
        pos += size
    return out


def test_rfm(spark, root, facts):
    per = _customer_orders(facts)
    as_of = max(f["OrderDate"].date() for rows in per.values() for f in rows) + dt.timedelta(days=1)
    stats = {}
    for c, rows in per.items():
        stats[c] = ((as_of - max(f["OrderDate"].date() for f in rows)).days, len(rows),
                    sum((f["OrderValue"] or Decimal(0)) for f in rows))
    ids = sorted(stats)
    r = _ntile(sorted(ids, key=lambda c: (-stats[c][0], c)))
    f = _ntile(sorted(ids, key=lambda c: (stats[c][1], c)))
    m = _ntile(sorted(ids, key=lambda c: (stats[c][2], c)))
    got = {row.CustomerID: (row.recency_days, row.frequency, row.monetary, row.r_score, row.f_score, row.m_score)
           for row in sequences.rfm_segments(spark, root).collect()}
    assert got == {c: (*stats[c], r[c], f[c], m[c]) for c in ids}


def test_daily_top3_keeps_ties(spark, root, facts):
    per = collections.defaultdict(lambda: collections.defaultdict(lambda: [Decimal(0), 0]))
    for f in facts:
        if f["OrderDate"] is None or f["RestaurantID"] is None or f["OrderValue"] is None:
            continue
        cell = per[f["OrderDate"].date()][f["RestaurantID"]]
        cell[0] += f["OrderValue"]
        cell[1] += 1
    want = {}
    for day, rests in per.items():
        for rid, (v, n) in rests.items():
            rank = 1 + sum(1 for other in rests.values() if other[0] > v)
            if rank <= 3:
                want[(day, rid)] = (v, n, rank)
    got = {(r.day, r.RestaurantID): (r.day_value, r.orders, r.rank)
           for r in order_reports.restaurant_daily_top3(spark, root).collect()}
    assert got == want


def test_cancellation_rank(spark, root, facts):
    per = collections.defaultdict(lambda: [0, 0])
    for f in facts:
        if f["RestaurantID"] is None:
            continue
        per[f["RestaurantID"]][0] += 1
        s = (f["OrderStatus"] or "").strip().lower()
        per[f["RestaurantID"]][1] += s == "cancelled"
    kept = [(rid, n, c, c / n) for rid, (n, c) in per.items() if n >= 5]
    kept.sort(key=lambda t: (-t[3], -t[1], t[0]))
    want = {t[0]: (t[1], t[2], i + 1) for i, t in enumerate(kept)}
    got = {r.RestaurantID: (r.orders, r.cancelled, r.rank)
           for r in order_reports.restaurant_cancellations(
               order_reports.inputs.facts(spark, root), min_orders=5).collect()}
    assert got == want


def test_new_vs_returning(spark, root, facts):
    per = _customer_orders(facts)
    first = {c: rows[0]["OrderDate"].date() for c, rows in per.items()}
    days = collections.defaultdict(lambda: [set(), set(), 0])
    for c, rows in per.items():
        for f in rows:
            d = f["OrderDate"].date()
            days[d][0].add(c)
            if d == first[c]:
                days[d][1].add(c)
                days[d][2] += 1
    want = {d: (len(a), len(b), len(a) - len(b), n) for d, (a, b, n) in days.items()}
    got = {r.day: (r.customers, r.new_customers, r.returning_customers, r.new_customer_orders)
           for r in order_reports.new_vs_returning_customers_daily(spark, root).collect()}
    assert got == want


def test_quantile_estimates_within_rank_tolerance(spark, root, facts):
    records = _records(root)
    lags = collections.defaultdict(list)
    for r in records:
        fields, _ = brute_force.decode(r["data"])
        if fields["OrderDate"] is not None:
            lags[r["shard"]].append((r["arrival_ts"] - fields["OrderDate"]).total_seconds())
    for row in record_reports.arrival_lag_quantiles_by_shard(spark, root).collect():
        values = sorted(lags[row.shard])
        n = len(values)
        assert row.records == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99), (0.999, row.p999)):
            rank = sum(1 for v in values if v <= est + 1e-9)
            assert any(math.isclose(est, v, abs_tol=1e-6) for v in values)
            assert abs(rank - q * n) <= 0.01 * n + 1, (row.shard, q)


def test_distinct_customers_estimate(spark, root, facts):
    exact = collections.defaultdict(set)
    for f in facts:
        if f["RestaurantID"] is not None and f["CustomerID"] is not None:
            exact[f["RestaurantID"]].add(f["CustomerID"])
    for r in order_reports.distinct_customers_per_restaurant_approx(spark, root).collect():
        assert abs(r.approx_customers - len(exact[r.RestaurantID])) <= 0.05 * len(exact[r.RestaurantID])
        assert r.approx_customers >= 1


def test_histogram_bins(spark, root, facts):
    rows = {r.bin: r for r in order_reports.order_value_histogram(spark, root).collect()}
    values = [f["OrderValue"] for f in facts if f["OrderValue"] is not None]
    assert sum(r.orders for r in rows.values()) == len(values)
    assert rows["[90,100]"].orders == sum(1 for v in values if 90 <= v <= 100)
    assert rows["[10,20)"].orders == sum(1 for v in values if 10 <= v < 20)
    assert ("above" in rows) == any(v > 100 for v in values)


def _status(f):
    return (f["OrderStatus"] or "").strip().lower()


def test_daily_kpis(spark, root, facts):
    days = collections.defaultdict(list)
    for f in facts:
        if f["OrderDate"] is not None:
            days[f["OrderDate"].date()].append(f)
    got = {r.day: r for r in order_reports.daily_order_kpis(spark, root).collect()}
    assert set(got) == set(days)
    for day, rows in days.items():
        r = got[day]
        values = [f["OrderValue"] for f in rows if f["OrderValue"] is not None]
        assert r.orders == len(rows)
        assert r.order_value == (sum(values) if values else None)
        assert r.delivered == sum(_status(f) == "delivered" for f in rows)
        assert r.cancelled == sum(_status(f) == "cancelled" for f in rows)
        assert math.isclose(r.cancel_rate, r.cancelled / len(rows))
        assert r.customers == len({f["CustomerID"] for f in rows if f["CustomerID"] is not None})
        if values:
            assert math.isclose(r.avg_order_value, float(sum(values)) / len(values))


def test_hourly_volume(spark, root, facts):
    cells = collections.defaultdict(lambda: [0, set()])
    for f in facts:
        if f["OrderDate"] is not None:
            t = f["OrderDate"]
            cell = cells[(t.isoweekday(), t.hour)]
            cell[0] += 1
            cell[1].add(t.date())
    got = {(r.weekday, r.hour): (r.orders, r.days) for r in order_reports.hourly_order_volume(spark, root).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in cells.items()}


def test_late_arrival_report(spark, root):
    per = collections.defaultdict(lambda: [0, 0, 0, 0, 0, None])
    for r in _records(root):
        fields, _ = brute_force.decode(r["data"])
        cell = per[r["arrival_ts"].date()]
        cell[0] += 1
        if fields["OrderDate"] is None:
            cell[1] += 1
            continue
        lag = (r["arrival_ts"] - fields["OrderDate"]).total_seconds()
        cell[2] += lag > 600
        cell[3] += lag > 86400
        cell[4] += lag < 0
        whole = int(lag)
        cell[5] = whole if cell[5] is None else max(cell[5], whole)
    got = {r.day: [r.records, r.undated, r.late_10m, r.late_1d, r.ahead, r.max_lag_seconds]
           for r in record_reports.late_arrival_report(spark, root).collect()}
    assert got == {k: v for k, v in per.items()}


def test_rollup_and_cube_levels(spark, root, facts):
    loaded = order_reports.inputs.loaded_restaurants(spark, root).collect()
    cuisine = {}
    for r in loaded:
        if r.CuisineType is not None:
            c = r.CuisineType.strip().lower()
            cuisine[r.RestaurantID] = min(c, cuisine.get(r.RestaurantID, c))
    rows = order_reports.gmv_rollup_cuisine_restaurant(spark, root).collect()
    total = [r for r in rows if r.level == 3]
    assert len(total) == 1 and total[0].orders == len(facts)
    per_cuisine = collections.Counter(cuisine.get(f["RestaurantID"], "unknown") for f in facts)
    assert {r.cuisine: r.orders for r in rows if r.level == 1} == dict(per_cuisine)
    per_pair = collections.Counter((cuisine.get(f["RestaurantID"], "unknown"), f["RestaurantID"]) for f in facts)
    assert {(r.cuisine, r.RestaurantID): r.orders for r in rows if r.level == 0} == dict(per_pair)
    cube = order_reports.status_vehicle_cube(spark, root).collect()
    assert {r.level for r in cube} == {0, 1, 2, 3}
    assert sum(r.orders for r in cube if r.level == 0) == len(facts)
    statuses = collections.Counter((f["OrderStatus"].strip().lower() if f["OrderStatus"] is not None else "unknown") for f in facts)
    assert {r.status: r.orders for r in cube if r.level == 1} == dict(statuses)


def test_driver_utilisation_adds_up(spark, root, facts):
    rows = sequences.driver_utilisation_hourly(spark, root).collect()
    assert all(0 < r.utilisation <= 1 + 1e-9 for r in rows)
    sessions = sequences.driver_activity_sessions(spark, root).collect()
    per_driver = collections.defaultdict(float)
    for s in sessions:
        per_driver[s.DriverID] += (s.session_end - s.session_start).total_seconds() / 60
    busy = collections.defaultdict(float)
    for r in rows:
        busy[r.DriverID] += r.busy_minutes
    assert set(busy) == set(per_driver)
    assert all(math.isclose(busy[d], per_driver[d], rel_tol=1e-9) for d in busy)


def test_delivery_time_drift(spark, root, facts):
    weeks = collections.defaultdict(lambda: [0, 0])
    for f in facts:
        if f["RestaurantID"] is None or f["OrderDate"] is None or f["DeliveryTime"] is None:
            continue
        d = f["OrderDate"].date()
        week = d - dt.timedelta(days=d.weekday())
        cell = weeks[(f["RestaurantID"], week)]
        cell[0] += 1
        cell[1] += f["DeliveryTime"]
    for r in order_reports.restaurant_prep_time_drift(spark, root).collect():
        n, total = weeks[(r.RestaurantID, r.week)]
        assert r.orders == n and math.isclose(r.avg_delivery_time, total / n)
        prior = [weeks[(r.RestaurantID, r.week - dt.timedelta(weeks=k))] for k in range(1, 5)]
        pn = sum(p[0] for p in prior)
        if pn:
            assert math.isclose(r.trailing_avg_delivery_time, sum(p[1] for p in prior) / pn)
        else:
            assert r.trailing_avg_delivery_time is None
