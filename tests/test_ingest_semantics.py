"""Watermark and deduplication semantics of the streaming ingest on a hand-built trace.

Ten-minute lateness, five-second slices; batch k holds the records listed for it. The trace is
run as one micro-batch and as one micro-batch per slice; both must give the same facts.
"""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from ordercast.sources.record_log import read_record_stream
from ordercast.streaming.ingest import (
    IngestOptions,
    IngestPaths,
    OrderIngest,
    batch_metrics,
    deliver,
    read_fact,
    read_side,
)

BASE = dt.datetime(2026, 3, 1, 12, 0, 0)
# (batch, key, event time) -- None stands for a JSON null
TRACE = [
    (0, 1, "12:00:00"), (0, 1, "12:00:00"), (0, 2, "11:00:00"),
    (1, 3, "11:00:00"), (1, 1, "12:01:00"),
    (2, 4, "11:00:00"), (2, 5, "11:50:00"), (2, 6, "11:50:01"), (2, 7, "13:00:00"),
    (3, 8, "13:00:00"), (3, None, None), (3, None, None),
    (4, 9, "13:00:00"),
    (5, 1, "13:01:00"),
]


def _payload(key, t):
    body = {"OrderID": key, "OrderDate": None if t is None else f"2026-03-01T{t}", "OrderStatus": "Delivered"}
    return json.dumps(body).encode()


def _write_log(spark, folder):
    schema = "sequence bigint, shard int, partition_key string, data binary, arrival_ts timestamp"
    for batch in range(6):
        rows = []
        for i, (b, key, t) in enumerate(TRACE):
            if b != batch:
                continue
            arrival = BASE + dt.timedelta(seconds=5 * batch, milliseconds=i)
            rows.append((i, 0, str(key), _payload(key, t), arrival))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def _order(pair):
    return (pair[0], pair[1] is not None, pair[1] or 0)


def _run(spark, scratch, per_file, bounded=False, compact_every=20, single_task_slices=1_000_000):
    log = f"{scratch}/log"
    _write_log(spark, log)
    paths = IngestPaths.under(f"{scratch}/out")
    options = IngestOptions(bounded=bounded, compact_every=compact_every, single_task_slices=single_task_slices)
    ingest = OrderIngest(spark, paths, options)
    ingest.run_available(read_record_stream(spark, log, max_files_per_trigger=1 if per_file else None))
    return paths


@pytest.mark.parametrize("per_file", [False, True])
def test_default_rule_keeps_first_arrival_and_drops_late(spark, scratch, per_file):
    paths = _run(spark, scratch, per_file)
    fact = read_fact(spark, paths.fact)
    got = sorted(((r.batch_id, r.OrderID) for r in fact.collect()), key=_order)
    assert got == [(0, 1), (0, 2), (1, 3), (2, 6), (2, 7), (3, None), (3, 8), (4, 9)]
    late = read_side(spark, paths.late).collect()
    assert sorted(r.OrderID for r in late) == [4, 5]
    assert {r.watermark for r in late} == {dt.datetime(2026, 3, 1, 11, 50)}
    metrics = {r.batch: r for r in batch_metrics(spark, paths.metrics).collect()}
    assert [metrics[b].appended for b in range(6)] == [2, 1, 2, 2, 1, 0]
    assert [metrics[b].repeats for b in range(6)] == [1, 1, 0, 1, 0, 1]
    assert metrics[0].watermark is None and metrics[1].watermark is None
    assert metrics[4].watermark == dt.datetime(2026, 3, 1, 12, 50)


@pytest.mark.parametrize("per_file", [False, True])
def test_bounded_rule_forgets_expired_keys(spark, scratch, per_file):
    paths = _run(spark, scratch, per_file, bounded=True)
    got = sorted(((r.batch_id, r.OrderID) for r in read_fact(spark, paths.fact).collect()), key=_order)
    assert got == [(0, 1), (0, 2), (1, 3), (2, 6), (2, 7), (3, 8), (4, 9), (5, 1)]


def test_replayed_batch_is_not_doubled(spark, scratch):
    paths = _run(spark, scratch, per_file=True)
    ingest = OrderIngest(spark, paths)
    before = read_fact(spark, paths.fact).count()
    # deliver the rows of micro-batch 2 again, as a retried batch would
    rows = spark.read.parquet(paths.fact).where(F.col("mb") == 2)
    deliver(rows, paths.fact)
    assert read_fact(spark, paths.fact).count() == before
    assert ingest.paths.fact == paths.fact


@pytest.mark.parametrize("bounded", [False, True])
def test_spark_native_operators_agree_with_one_slice_per_batch(spark, scratch, bounded):
    from ordercast.streaming.native import native_ingest_query

    log = f"{scratch}/log"
    _write_log(spark, log)
    out = f"{scratch}/native"
    query = native_ingest_query(read_record_stream(spark, log, max_files_per_trigger=1), out, f"{scratch}/cp",
                                trigger={"availableNow": True}, bounded=bounded)
    query.awaitTermination()
    got = sorted(((r.mb, r.OrderID) for r in spark.read.parquet(out).collect()), key=_order)
    paths = _run(spark, f"{scratch}/ours", per_file=True, bounded=bounded)
    ours = sorted(((r.batch_id, r.OrderID) for r in read_fact(spark, paths.fact).collect()), key=_order)
    assert got == ours


@pytest.mark.parametrize("bounded", [False, True])
def test_compacted_state_gives_the_same_facts(spark, scratch, bounded):
    paths = _run(spark, scratch, per_file=True, bounded=bounded, compact_every=2)
    got = sorted(((r.batch_id, r.OrderID) for r in read_fact(spark, paths.fact).collect()), key=_order)
    if bounded:
        assert got == [(0, 1), (0, 2), (1, 3), (2, 6), (2, 7), (3, 8), (4, 9), (5, 1)]
    else:
        assert got == [(0, 1), (0, 2), (1, 3), (2, 6), (2, 7), (3, None), (3, 8), (4, 9)]


@pytest.mark.parametrize("per_file", [False, True])
def test_distributed_slice_numbering_gives_the_same_facts(spark, scratch, per_file):
    paths = _run(spark, scratch, per_file=per_file, single_task_slices=0)
    got = sorted(((r.batch_id, r.OrderID) for r in read_fact(spark, paths.fact).collect()), key=_order)
    assert got == [(0, 1), (0, 2), (1, 3), (2, 6), (2, 7), (3, None), (3, 8), (4, 9)]
    late = read_side(spark, paths.late).collect()
    assert sorted(r.OrderID for r in late) == [4, 5]
