"""Fields and types found in payloads, against a plain-Python reading of the same payloads."""

import collections
import datetime as dt
import json
import os

import pytest

from ordercast.plans import record_reports
from ordercast.spec import FACT_COLUMNS, RECORD_SCHEMA

from .test_decode_and_facts import _records

# payloads made up for the test
ODD = ['{"a": 1, "a": "x", "a": 2, "A": null, " a": [1], "\\u0061b": {"a": true}, "": false}', '{"a": 1.5}', '{"a": 1e400, "OrderID": "7"}',
       '{"a": 1} {"b": 2}', '[{"c": 1}]', "null", "", "{}", '{"a": 1']


def expected(records):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", tuple: "object"}
    found = collections.defaultdict(list)
    for r in records:
        try:
            fields = json.loads(r["data"].decode("utf-8", errors="replace"), object_pairs_hook=tuple)
        except ValueError:
            continue
        if isinstance(fields, tuple):
            for name, kind in {(name, kinds[type(value)]) for name, value in fields}:
                found[name, kind].append(r["arrival_ts"])
    return {(name, kind, name in FACT_COLUMNS, len(at), min(at), max(at)) for (name, kind), at in found.items()}


def test_odd_payloads(spark, scratch):
    records = [{"sequence": k, "shard": 0, "partition_key": "k", "data": text.encode(), "arrival_ts": dt.datetime(2026, 3, 1, 0, k)} for k, text in enumerate(ODD)]
    spark.createDataFrame([tuple(r.values()) for r in records], RECORD_SCHEMA).write.parquet(f"{scratch}/order_records.parquet")
    assert {tuple(r) for r in record_reports.payload_schema_drift(spark, scratch).collect()} == expected(records)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_whole_log(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    assert {tuple(r) for r in record_reports.payload_schema_drift(spark, root).collect()} == expected(_records(root))
