"""Physical plans: no Python in the row path, filters and columns pushed to the scans."""

import os

import pytest

from ordercast import tables
from ordercast.plans import order_reports, record_reports, sequences

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", [
    order_reports.orders_by_status, order_reports.daily_order_kpis, order_reports.status_vehicle_cube,
    order_reports.restaurant_daily_top3, sequences.customer_repeat_interval,
    sequences.driver_activity_sessions, record_reports.decode_order_payloads, record_reports.duplicate_record_report,
    record_reports.late_arrival_report,
])
def test_no_python_in_row_path(spark, root, job):
    plan = _plan(job(spark, root))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_replay_prunes_shards_at_the_scan(spark, root):
    df = record_reports.pick_records(tables.order_records(spark, root), shards=[3])
    plan = _plan(df)
    assert "PushedFilters" in plan and "shard" in plan.split("PushedFilters")[1].split("]")[0]


def test_reports_read_only_needed_columns(spark, root):
    df = record_reports.hot_partition_keys(spark, root)
    plan = _plan(df)
    schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else plan
    assert "sequence" not in schema.split("struct<")[1].split(">")[0]


def test_limited_replay_moves_few_payloads(spark, root):
    records = tables.order_records(spark, root)
    assert "WindowGroupLimit" in _plan(records.transform(lambda df: record_reports.first_of_shards(df, 5)))
    every = record_reports.replay(records).where("rank < 5").collect()
    assert sorted(record_reports.replay(records, limit=5).collect()) == sorted(every)
