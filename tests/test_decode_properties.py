"""Randomised payloads: Spark decoding agrees with the plain-Python rules, and encoding round-trips."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordercast.functions.payload import decode_orders
from ordercast.spec import FACT_COLUMNS

from . import brute_force

ids = st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1), st.integers(2**63, 2**64), st.floats(-1e6, 1e6),
                st.text(alphabet="0123456789", min_size=1, max_size=6), st.booleans())
minutes = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1), st.integers(2**31, 2**40), st.floats(0, 100))
money = st.one_of(
    st.none(),
    st.decimals(min_value=-1_000_000, max_value=1_000_000, places=3, allow_nan=False).map(float),
    st.integers(-2_000_000, 2_000_000),
    st.decimals(min_value=0, max_value=100_000, places=2, allow_nan=False).map(str),
    st.sampled_from(["", "n/a", "abc"]),
)
instants = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 1, 1))
times = st.one_of(
    st.none(),
    instants.map(lambda t: t.strftime("%Y-%m-%dT%H:%M:%S")),
    instants.map(lambda t: t.strftime("%Y-%m-%dT%H:%M:%S.%f")),
    instants.map(lambda t: t.strftime("%Y-%m-%dT%H:%M:%SZ")),
    st.tuples(instants, st.integers(-12, 14)).map(lambda p: p[0].strftime("%Y-%m-%dT%H:%M:%S") + f"{p[1]:+03d}:00"),
    st.integers(0, 2_000_000_000),
    st.sampled_from(["", "bad", "03/15/2026 10:00", "2026-03-32T25:61:00"]),
)
statuses = st.one_of(st.none(), st.text(max_size=12))
FIELD_VALUES = {
    "OrderID": ids, "CustomerID": ids, "RestaurantID": ids, "DriverID": ids, "OrderDate": times,
    "DeliveryTime": minutes, "OrderValue": money, "DeliveryFee": money, "TipAmount": money, "OrderStatus": statuses,
}


@st.composite
def payloads(draw):
    obj = {}
    for name, values in FIELD_VALUES.items():
        if draw(st.booleans()) or name == "OrderID":
            obj[name] = draw(values)
    if draw(st.booleans()):
        obj["Notes"] = draw(st.text(max_size=30))
    if draw(st.integers(0, 9)) == 0:
        obj["orderID"] = obj.pop("OrderID")
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    cut = draw(st.integers(0, 30))
    if cut == 0:
        text = text[: len(text) // 2]
    elif cut == 1:
        text = "[" + text + "]"
    return text.encode("utf-8")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads(), min_size=50, max_size=120))
def test_random_payloads_decode_as_the_rules_say(spark, batch):
    rows = [(i, 0, "k", data, dt.datetime(2026, 3, 1)) for i, data in enumerate(batch)]
    df = spark.createDataFrame(rows, "sequence bigint, shard int, partition_key string, data binary, arrival_ts timestamp")
    got = {r.sequence: r for r in decode_orders(df).collect()}
    for i, data in enumerate(batch):
        fields, corrupt = brute_force.decode(data)
        row = got[i]
        assert tuple(row[c] for c in FACT_COLUMNS) == tuple(fields[c] for c in FACT_COLUMNS), data
        assert row.corrupt == corrupt, data
