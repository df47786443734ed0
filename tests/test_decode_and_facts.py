"""Decoding, first-arrival facts and the ingest compared with the plain-Python rules."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from ordercast import tables
from ordercast.functions.payload import decode_orders
from ordercast.operators.first_arrival import first_arrival_orders
from ordercast.plans import record_reports, stream_jobs
from ordercast.spec import FACT_COLUMNS

from . import brute_force


def _records(root):
    table = pq.read_table(os.path.join(root, "order_records.parquet")).to_pylist()
    for r in table:
        ts = r["arrival_ts"]
        r["arrival_ts"] = ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
    return table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_decoding_matches_rules(spark, root):
    records = _records(root)
    expected = {}
    for r in records:
        fields, corrupt = brute_force.decode(r["data"])
        expected[(r["shard"], r["sequence"])] = (tuple(fields[f] for f in FACT_COLUMNS), corrupt)
    got = decode_orders(tables.order_records(spark, root)).collect()
    assert len(got) == len(records)
    mismatches = []
    for row in got:
        key = (row.shard, row.sequence)
        value = (tuple(row[f] for f in FACT_COLUMNS), row.corrupt)
        if expected[key] != value:
            mismatches.append((key, expected[key], value))
    assert not mismatches, mismatches[:5]


# made-up payloads covering each decoding rule
CASES = [
    (b'{"OrderID": 1, "OrderValue": 12.345, "x": 1}', {"OrderID": 1, "OrderValue": "12.35"}, False),
    (b'{"OrderID": 1, "OrderDate": "2024-01-01T10:00:00+02:00"}', {"OrderID": 1, "OrderDate": dt.datetime(2024, 1, 1, 8)}, False),
    (b'{"OrderID": 1, "OrderDate": 1704103200}', {"OrderID": 1, "OrderDate": dt.datetime(2024, 1, 1, 10)}, False),
    (b'{"orderID": 1, "OrderValue": 2}', {"OrderValue": "2.00"}, False),
    (b'{"OrderID": "7", "OrderValue": "1.5"}', {"OrderValue": "1.50"}, True),
    (b'{"OrderID": 1.5, "OrderValue": 1}', {"OrderValue": "1.00"}, True),
    (b'{"OrderID": 3000000000, "DeliveryTime": 3000000000}', {"OrderID": 3000000000}, True),
    (b'{"OrderID": 1, "OrderValue": 1000000.00}', {"OrderID": 1}, True),
    (b'{"OrderID": 1, "OrderDate": "bad"}', {"OrderID": 1}, True),
    (b'{"OrderID": 1, "OrderStatus": "Deliv\xe9\xff"}', {"OrderID": 1, "OrderStatus": "Deliv��"}, False),
    (b'[{"OrderID": 1}]', {}, True),
    (b"oops", {}, True),
    (b"", {}, True),
    (b"null", {}, True),
    (b'{"OrderID": null, "TipAmount": null}', {}, False),
]


def test_decoding_cases(spark):
    from decimal import Decimal

    rows = [(i, 0, "k", data, dt.datetime(2024, 1, 1)) for i, (data, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "sequence bigint, shard int, partition_key string, data binary, arrival_ts timestamp")
    got = {r.sequence: r for r in decode_orders(df).collect()}
    for i, (_, fields, corrupt) in enumerate(CASES):
        row = got[i]
        for name in FACT_COLUMNS:
            want = fields.get(name)
            if isinstance(want, str) and name in ("OrderValue", "DeliveryFee", "TipAmount"):
                want = Decimal(want)
            assert row[name] == want, (i, name, row[name], want)
        assert row.corrupt == corrupt, i


def test_first_arrival_matches_rules(spark, root):
    expected = brute_force.first_arrival(_records(root))
    got = {r.OrderID: r for r in first_arrival_orders(tables.order_records(spark, root)).collect()}
    assert set(got) == set(expected)
    for key, fields in expected.items():
        assert tuple(got[key][f] for f in FACT_COLUMNS) == tuple(fields[f] for f in FACT_COLUMNS), key


def test_ingest_matches_rules(spark, root):
    expected = brute_force.ingest(_records(root))
    got = stream_jobs.ingest_orders_stream(spark, root).collect()

    def canon(fields):
        return tuple(json.dumps(str(fields[f])) for f in FACT_COLUMNS)

    assert sorted(canon(r.asDict()) for r in got) == sorted(canon(e) for e in expected)


def test_batch_metrics_add_up(spark, root):
    m = stream_jobs.ingest_batch_metrics(spark, root).collect()
    assert all(r.records == r.late + r.repeats + r.appended for r in m)
    assert sorted(r.batch for r in m) == list(range(len(m)))
    assert sum(r.records for r in m) == len(_records(root))


def test_quarantine_reasons(spark, root):
    rows = record_reports.order_payload_quarantine(spark, root).collect()
    records = {(r["shard"], r["sequence"]): r for r in _records(root)}
    for row in rows:
        fields, corrupt = brute_force.decode(records[(row.shard, row.sequence)]["data"])
        assert corrupt or fields["OrderID"] is None
        assert row.reason in ("not_object", "bad_field", "no_key")
    flagged = 0
    for r in records.values():
        fields, corrupt = brute_force.decode(r["data"])
        flagged += corrupt or fields["OrderID"] is None
    assert flagged == len(rows)
