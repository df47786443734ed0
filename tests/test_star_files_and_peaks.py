"""Key-complete star, raw CSV files and concurrent deliveries against plain-Python versions."""

import collections
import csv
import datetime as dt
import os
import random

import pytest
from ordercast.operators.concurrency import hourly_peaks
from ordercast.plans import inputs, order_reports
from ordercast.sources.csv_records import read_csv_records
from ordercast.spec import  FACT_ORDERS

from . import brute_force
from .test_decode_and_facts import _records


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


# ---------------------------------------------------------------- star with keys that hold


# ---------------------------------------------------------------- CSV files


def made_up_fields(pick):
    return [None if pick.random() < 0.1 else "".join(pick.choice(['"', ",", "\n", "\r\n", "\\", " ", "é", "ab", "字", "'", "\t", "x" * 30]) for _ in range(pick.randint(1, 12)))
            for _ in range(pick.choice([3, 4, 4, 4, 5]))]


def write_csv(path, rows):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n").writerows([["h1", "h2", "h3", "h4"], *rows])


@pytest.mark.parametrize("split", ["400", "1m"])
def test_records_across_splits(spark, scratch, split):
    pick = random.Random(6)
    rows = [[str(k), *made_up_fields(pick)[1:]] for k in range(600)] + [["long", "line\n" * 2000, "", None]]
    os.mkdir(f"{scratch}/csv")
    write_csv(f"{scratch}/csv/a.csv", rows[:500])
    write_csv(f"{scratch}/csv/b.csv", rows[500:])
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = read_csv_records(spark, f"{scratch}/csv", 4).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    status = {3: "missing_fields", 4: "ok", 5: "extra_fields"}
    assert sorted(map(repr, ((r.fields, r.status) for r in found))) == sorted(map(repr, (([f or None for f in row], status[len(row)]) for row in rows)))


# ---------------------------------------------------------------- concurrent deliveries


def peaks_of(intervals):
    hours, out = collections.Counter(s.replace(minute=0, second=0, microsecond=0) for s, _ in intervals), set()
    for hour, started in hours.items():
        until = hour + dt.timedelta(hours=1)
        moments = {hour} | {t for pair in intervals for t in pair if hour <= t < until}
        peak, at = max(((sum(s <= t < e for s, e in intervals), t) for t in moments), key=lambda p: (p[0], -p[1].timestamp()))
        out.add((hour, started, peak, at))
    return out


def test_peaks_of_made_up_intervals(spark):
    pick = random.Random(2)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for _ in range(400):
        begin = start + dt.timedelta(seconds=pick.choice([0, 1800, 3600, pick.randint(0, 40_000)]))
        rows.append((begin, begin + dt.timedelta(minutes=pick.choice([15, 30, 60, 200]))))
    found = hourly_peaks(spark.createDataFrame(rows, "a timestamp, b timestamp"), "a", "b").collect()
    assert {tuple(r) for r in found} == peaks_of(rows) and len(found) == len(peaks_of(rows))


def test_peaks_of_orders(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = [(f["OrderDate"], f["OrderDate"] + dt.timedelta(minutes=f["DeliveryTime"])) for f in brute_force.first_arrival(_records(root)).values()
            if f["OrderDate"] and (f["DeliveryTime"] or 0) > 0 and (f["OrderStatus"] or "").strip().lower() != "cancelled"]
    assert {tuple(r) for r in order_reports.peak_concurrent_deliveries(spark, root).collect()} == peaks_of(rows)
