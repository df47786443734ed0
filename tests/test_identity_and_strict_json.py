"""Long account chains end in one cluster, and payload rules hold for odd JSON in any session time zone."""

import datetime as dt

import pytest

from ordercast.functions.payload import decode_orders
from ordercast.operators.identity import identity_clusters


def test_chain_of_accounts_is_one_cluster(spark):
    # made-up accounts: each shares an email with the one before and a phone with the one after
    rows = [(k, f"p{k // 2}@example.com", f"555000{(k + 1) // 2:04d}") for k in range(300)]
    found = identity_clusters(spark.createDataFrame(rows, "CustomerID bigint, CustomerEmail string, CustomerPhone string")).collect()
    assert {(r.cluster_id, r.cluster_size) for r in found} == {(0, 300)}
    assert len(found) == 300


CASES = [  # payloads made up for the test
    ('{"OrderID": 5, "OrderDate": "2026-03-05T12:30:00"}', 5, dt.datetime(2026, 3, 5, 12, 30), False),
    ('{"OrderID": 5, "OrderDate": "2026-03-05T12:30:00+02:00"}', 5, dt.datetime(2026, 3, 5, 10, 30), False),
    ('{"OrderID": 5, "OrderDate": "12:30"}', 5, None, True),
    ('{"OrderID": 5, "OrderDate": "2026"}', 5, None, True),
    ('{"OrderID": 5, "OrderDate": "2026-03-05"}', 5, None, True),
    ("{'OrderID': 5}", None, None, True),
    ('{"OrderID": 5} trailing', None, None, True),
    ('{"OrderID": 5, "OrderStatus": 7}', 5, None, True),
    ('{"OrderID": 5}{"OrderID": 6}', None, None, True),
    ('{"OrderID": 5} trailing }', None, None, True),
    ('{"OrderID": 5}, {"OrderID": 6}', None, None, True),
    ('{"OrderID": 5}]', None, None, True),
    ('{"OrderID": 5}}', None, None, True),
    ('{"OrderID": 5}, "x": {"y": 1}', None, None, True),
    ('{"Notes": {"OrderDate": 7}, "OrderDate": "2026-03-05T12:30:00", "OrderID": 5}', 5, dt.datetime(2026, 3, 5, 12, 30), False),
    ('{"Notes": {"OrderStatus": "x"}, "OrderStatus": {"y": 1}, "OrderID": 5}', 5, None, True),
    ('{"OrderDate": {"y": 1}, "OrderID": 5}', 5, None, True),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_strict_payload_rules(spark, zone):
    rows = [(0, k, text.encode()) for k, (text, *_) in enumerate(CASES)]
    records = spark.createDataFrame(rows, "shard int, sequence bigint, data binary")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = decode_orders(records, ("sequence",)).selectExpr("sequence", "OrderID", "unix_seconds(OrderDate) AS at", "OrderStatus", "corrupt").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for row in found:
        _, order, date, corrupt = CASES[row.sequence]
        at = None if date is None else int(date.replace(tzinfo=dt.timezone.utc).timestamp())
        assert (row.OrderID, row["at"], row.OrderStatus, row.corrupt) == (order, at, None, corrupt)
