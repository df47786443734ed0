"""Producer round trips, generation laws, restarts and the streaming aggregations."""

import collections
import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ordercast import tables
from ordercast.plans import inputs, record_reports, stream_jobs
from ordercast.sources.record_log import read_record_stream, read_records
from ordercast.spec import FACT_COLUMNS
from ordercast.streaming import ingest
from ordercast.streaming.ingest import IngestPaths, OrderIngest, deliver_batch, read_fact

from . import brute_force
from .test_decode_and_facts import _records


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_replay_pages_cover_each_shard_once(spark, root):
    pages = record_reports.replay_shard_pages(spark, root).collect()
    per = collections.defaultdict(list)
    for r in pages:
        per[r.shard].append((r.sequence, r.rank, r.page))
    total = tables.order_records(spark, root).count()
    assert len(pages) == total
    for rows in per.values():
        rows.sort()
        assert [rank for _, rank, _ in rows] == list(range(len(rows)))
        assert all(page == rank // 10 for _, rank, page in rows)
    after = {0: sorted(per[0])[4][0]}
    limited = record_reports.replay_shard_pages(spark, root, shards=[0], after=after, limit=7).collect()
    assert [r.sequence for r in sorted(limited, key=lambda r: r.rank)] == [s for s, _, _ in sorted(per[0])[5:12]]


class _CrashOnce(OrderIngest):
    """An ingest that fails once, after writing the facts of one micro-batch but before finishing it."""

    crashed = False

    def process(self, batch, mb):
        if mb == 2 and not _CrashOnce.crashed:
            super().process(batch, mb)
            _CrashOnce.crashed = True
            raise RuntimeError("simulated executor loss")
        super().process(batch, mb)


def test_crash_and_restart_match_uninterrupted(spark, scratch, root):
    log = os.path.join(scratch, "log")
    records = tables.order_records(spark, root)
    days = sorted(r[0] for r in records.select(F.to_date("arrival_ts")).distinct().collect())
    for day in days[:6]:
        records.where(F.to_date("arrival_ts") == F.lit(day)).coalesce(1).write.mode("append").parquet(log)
    source = read_records(spark, log)
    expected = brute_force.ingest([r.asDict() for r in source.collect()])
    paths = IngestPaths.under(os.path.join(scratch, "out"))
    with pytest.raises(Exception):
        _CrashOnce(spark, paths).run_available(read_record_stream(spark, log, max_files_per_trigger=1))
    OrderIngest(spark, paths).run_available(read_record_stream(spark, log, max_files_per_trigger=1))
    got = read_fact(spark, paths.fact).collect()

    def canon(d):
        return tuple(str(d[f]) for f in FACT_COLUMNS)

    assert sorted(canon(r.asDict()) for r in got) == sorted(canon(e) for e in expected)


def test_latest_state_matches_last_record(spark, root):
    records = sorted(_records(root), key=lambda r: (r["arrival_ts"], r["shard"], r["sequence"]))
    last, count = {}, collections.Counter()
    for r in records:
        fields, _ = brute_force.decode(r["data"])
        if fields["OrderID"] is None:
            continue
        last[fields["OrderID"]] = fields
        count[fields["OrderID"]] += 1
    from ordercast.plans import insight_jobs

    got = {r.OrderID: r for r in insight_jobs.latest_order_state(spark, root).collect()}
    assert set(got) == set(last)
    for k, f in last.items():
        assert tuple(got[k][c] for c in FACT_COLUMNS) == tuple(f[c] for c in FACT_COLUMNS)
        assert got[k].updates == count[k] - 1


def test_stream_aggregates_match_batch(spark, root):
    facts = [r.asDict() for r in stream_jobs.ingest_orders_stream(spark, root).collect()]
    tumbling = {r.window_start: (r.orders, r.delivered) for r in stream_jobs.tumbling_5min_orders_stream(spark, root).collect()}
    want = collections.defaultdict(lambda: [0, 0])
    for f in facts:
        if f["OrderDate"] is None:
            continue
        t = f["OrderDate"]
        start = t - dt.timedelta(minutes=t.minute % 5, seconds=t.second, microseconds=t.microsecond)
        want[start][0] += 1
        want[start][1] += (f["OrderStatus"] or "").strip().lower() == "delivered"
    assert tumbling == {k: tuple(v) for k, v in want.items()}
    sliding = {r.window_start: (r.orders, r.customers) for r in stream_jobs.sliding_hourly_order_value_stream(spark, root).collect()}
    want = collections.defaultdict(lambda: [0, set()])
    for f in facts:
        if f["OrderDate"] is None:
            continue
        t = f["OrderDate"]
        base = t - dt.timedelta(minutes=t.minute % 5, seconds=t.second, microseconds=t.microsecond)
        for i in range(12):
            start = base - dt.timedelta(minutes=5 * i)
            want[start][0] += 1
            if f["CustomerID"] is not None:
                want[start][1].add(f["CustomerID"])
    assert sliding == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_reconciliation_adds_up(spark, root):
    row = stream_jobs.ingest_reconciliation(spark, root).first()
    assert row.records == row.late + row.repeats + row.appended
    assert row.facts == row.appended
    assert row.records == tables.order_records(spark, root).count()


def test_ingest_from_latest_skips_backlog(spark, root):
    start = dt.datetime(2026, 3, 16)
    expected = brute_force.ingest([r for r in _records(root) if r["arrival_ts"] > start])
    got = stream_jobs.ingest_from_latest(spark, root, start).collect()

    def canon(d):
        return tuple(str(d[f]) for f in FACT_COLUMNS)

    assert sorted(canon(r.asDict()) for r in got) == sorted(canon(e) for e in expected)


def test_backfill_completes_the_fact_table(spark, root):
    inserted = stream_jobs.backfill_dropped_orders(spark, root).collect()
    facts = {r.OrderID for r in stream_jobs.ingest_orders_stream(spark, root).collect() if r.OrderID is not None}
    first = brute_force.first_arrival(_records(root))
    assert {r.OrderID for r in inserted} == set(first) - facts
    for r in inserted:
        assert tuple(r[c] for c in FACT_COLUMNS) == tuple(first[r.OrderID][c] for c in FACT_COLUMNS)


def _same_rows(a, b, columns=FACT_COLUMNS):
    a, b = a.select(*columns), b.select(*columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_redelivery_restart_and_reingest_end_with_the_same_facts(spark, root):
    plain = stream_jobs.ingest_orders_stream(spark, root)
    assert _same_rows(stream_jobs.idempotent_batch_append(spark, root), plain)
    assert _same_rows(stream_jobs.ingest_orders_restart(spark, root), plain)
    assert _same_rows(stream_jobs.refresh_then_reingest(spark, root), plain)


def test_a_delivered_batch_replaces_only_its_own_rows(spark, scratch):
    # batch 2 reaches over the end of the first micro-batch and fills the second
    rows = [(0, 1, 10), (0, 2, 11), (1, 2, 12), (2, 2, 13), (2, 3, 14)]
    fact = os.path.join(scratch, "fact")
    spark.createDataFrame(rows, "mb bigint, batch_id bigint, OrderID bigint").write.partitionBy("mb").parquet(fact)
    for batch, ids in [(2, [11, 12, 13]), (1, [20]), (3, [14]), (9, [30])]:
        again = spark.createDataFrame([(batch, i) for i in ids], "batch_id bigint, OrderID bigint")
        deliver_batch(again, fact, batch)
    found = sorted((r.batch_id, r.OrderID) for r in spark.read.parquet(fact).collect())
    assert found == [(1, 20), (2, 11), (2, 12), (2, 13), (3, 14), (9, 30)]


def test_a_crash_during_a_delivery_loses_nothing(spark, scratch, monkeypatch):
    fact = os.path.join(scratch, "fact")
    rows = [(0, 1, 10), (0, 2, 11), (1, 2, 12), (1, 3, 13)]
    spark.createDataFrame(rows, "mb bigint, batch_id bigint, OrderID bigint").write.partitionBy("mb").parquet(fact)
    again = spark.createDataFrame([(2, 21)], "batch_id bigint, OrderID bigint")
    finish, calls = ingest.finish_deliveries, []

    def crash(*args):
        calls.append(args)
        if len(calls) == 2:  # the new rows are written whole, and the old ones of one folder are already gone
            shutil.rmtree(f"{fact}/mb=1")
            raise RuntimeError("made-up crash")
        finish(*args)

    monkeypatch.setattr(ingest, "finish_deliveries", crash)
    with pytest.raises(RuntimeError, match="made-up crash"):
        deliver_batch(again, fact, 2)
    monkeypatch.undo()
    deliver_batch(again, fact, 2)
    assert sorted(tuple(r) for r in spark.read.parquet(fact).select("batch_id", "OrderID").collect()) == [(1, 10), (2, 21), (3, 13)]


def test_daily_restaurant_stream_matches_batch(spark, root):
    facts = [r.asDict() for r in stream_jobs.ingest_orders_stream(spark, root).collect()]
    want = collections.defaultdict(lambda: [0, None])
    for f in facts:
        if f["OrderDate"] is None or f["RestaurantID"] is None:
            continue
        cell = want[(f["OrderDate"].date(), f["RestaurantID"])]
        cell[0] += 1
        if f["OrderValue"] is not None:
            cell[1] = (cell[1] or 0) + f["OrderValue"]
    got = {(r.day, r.RestaurantID): [r.orders, r.order_value] for r in stream_jobs.daily_restaurant_value_stream(spark, root).collect()}
    assert got == {k: v for k, v in want.items()}
