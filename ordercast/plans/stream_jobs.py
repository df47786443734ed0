"""The streaming ingest and the jobs built on its output, as runnable jobs over a record log.

Each job starts a real Structured Streaming query over the log, runs it until the backlog is
done (``availableNow``), and returns the resulting table read back. Output folders and
checkpoints are created under the session's shared checkpoint folder, one set per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.payload import decode_orders
from ..operators.first_arrival import ARRIVAL_ORDER, first_arrival_orders, first_per_key
from ..operators.keys import join_dimensions
from ..session import cut_lineage, work_path
from ..sources.record_log import read_record_stream
from ..spec import FACT_COLUMNS
from ..streaming.ingest import (
    IngestOptions,
    IngestPaths,
    OrderIngest,
    batch_metrics,
    deliver,
    deliver_batch,
    read_fact,
    read_side,
)
from ..streaming.overdue import OverdueOrders
from . import inputs, warehouse


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/order_records.parquet"


def run_ingest(spark: SparkSession, root: str, options: IngestOptions = IngestOptions(),
               folder: str | None = None, start_after: dt.datetime | None = None, log: str | None = None) -> IngestPaths:
    """Run the ingest over ``log`` (default: the one under ``root``) until its backlog is done; returns its paths."""
    paths = IngestPaths.under(folder or work_path(spark, "ingest"))
    stream = read_record_stream(spark, log or _log_path(root))
    if start_after is not None:
        stream = stream.where(F.col("arrival_ts") > F.lit(start_after))
    OrderIngest(spark, paths, options).run_available(stream)
    return paths


def _facts_of(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return read_fact(spark, paths.fact).select(*FACT_COLUMNS)


def _redeliver(spark: SparkSession, paths: IngestPaths, mb: int) -> None:
    """Deliver micro-batch ``mb`` to the fact sink a second time with the same rows, as a retry does."""
    held = work_path(spark, "redelivery")
    spark.read.parquet(paths.fact).where(F.col("mb") == mb).write.parquet(held)
    deliver(spark.read.parquet(held), paths.fact)


def ingest_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    """The streaming job: decode, drop late and repeated orders, append survivors to the fact table."""
    return _facts_of(spark, run_ingest(spark, root))


def late_order_records(spark: SparkSession, root: str) -> DataFrame:
    """Records the ingest dropped as late, with the watermark that rejected each."""
    paths = run_ingest(spark, root)
    return read_side(spark, paths.late).select(
        "shard", "sequence", "batch", "OrderID", "OrderDate", "watermark", "lag_seconds"
    )


def ingest_batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of the ingest: records in, late drops, repeat drops, rows appended and watermark."""
    return batch_metrics(spark, run_ingest(spark, root).metrics)


def dedup_orders_within_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Bounded-state ingest: a key is forgotten once the watermark passes its copy's time + lateness."""
    paths = run_ingest(spark, root, IngestOptions(bounded=True))
    return read_fact(spark, paths.fact).select(F.col("batch_id").alias("batch"), *FACT_COLUMNS)


def ingest_orders_restart(spark: SparkSession, root: str) -> DataFrame:
    """The ingest stopped halfway through the log, restarted from its checkpoint, and its last batch
    delivered again.

    The log arrives in two parts. The query stops after the first; the restarted one resumes offsets,
    slice numbering, watermark and seen keys from the checkpoint and reads only the second. The
    redelivered batch replaces its own rows, so the table ends as if the job had never stopped.
    """
    folder, log = work_path(spark, "ingest-restart"), work_path(spark, "arriving-log")
    records = tables.order_records(spark, root)
    arrival = F.unix_micros("arrival_ts")
    first, last = records.agg(F.min(arrival), F.max(arrival)).first()
    second_part = F.coalesce(arrival > F.lit(((first or 0) + (last or 0)) // 2), F.lit(False))
    records.where(~second_part).write.parquet(log)
    paths = run_ingest(spark, root, folder=folder, log=log)
    records.where(second_part).write.mode("append").parquet(log)
    run_ingest(spark, root, folder=folder, log=log)
    # the sink receives its last micro-batch a second time, as after a crash before commit
    last = spark.read.parquet(paths.fact).agg(F.max("mb")).collect()[0][0]
    if last is not None:
        _redeliver(spark, paths, last)
    return _facts_of(spark, paths)


def idempotent_batch_append(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, then deliver the first and the last batch again; each delivery replaces only its own rows."""
    paths = run_ingest(spark, root)
    bounds = read_fact(spark, paths.fact).agg(F.min("batch_id"), F.max("batch_id")).first()
    for batch in sorted({b for b in bounds if b is not None}):
        again = work_path(spark, "redelivery")
        read_fact(spark, paths.fact).where(F.col("batch_id") == batch).write.parquet(f"{again}/rows")
        deliver_batch(spark.read.parquet(f"{again}/rows"), paths.fact, batch)
    return read_fact(spark, paths.fact)


def refresh_then_reingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, rebuild the star (emptying factOrders), then ingest again under a fresh checkpoint."""
    wh = warehouse.scratch_warehouse(spark)
    first = run_ingest(spark, root)
    warehouse.refresh_star(spark, wh, warehouse.extracts_under(spark, root))
    warehouse.insert_facts(wh, _facts_of(spark, first))
    warehouse.refresh_star(spark, wh, warehouse.extracts_under(spark, root))
    # a new table generation gets its own checkpoint
    second = run_ingest(spark, root)
    warehouse.insert_facts(wh, _facts_of(spark, second))
    return spark.table(wh.table(warehouse.FACT_ORDERS))


def backfill(fact: DataFrame, first_arrival: DataFrame) -> DataFrame:
    """first-arrival rows whose OrderID is missing from the fact table (the insert set)."""
    have = fact.select("OrderID").where(F.col("OrderID").isNotNull())
    return first_arrival.join(have, "OrderID", "left_anti").select(*FACT_COLUMNS)


def _insert(spark: SparkSession, paths: IngestPaths, rows: DataFrame) -> None:
    """Add orders to the fact table as a batch of their own."""
    # below every id used so far, so no earlier insert is replaced
    own = F.lit(min(spark.read.parquet(paths.fact).agg(F.min("mb")).first()[0] or 0, 0) - 1).cast("bigint")
    deliver(rows.select(own.alias("batch_id"), *FACT_COLUMNS, own.alias("mb")), paths.fact)


def backfill_dropped_orders(spark: SparkSession, root: str) -> DataFrame:
    """Merge into the ingested fact table the orders the stream dropped as late; returns the inserts.

    The inserts are appended to the fact table as their own batch; running the backfill again
    finds nothing missing.
    """
    paths = run_ingest(spark, root)
    fact = spark.read.parquet(paths.fact)
    inserts = backfill(fact, first_arrival_orders(tables.order_records(spark, root)))
    staged = work_path(spark, "backfill")
    inserts.write.parquet(staged)
    added = spark.read.parquet(staged)
    _insert(spark, paths, added)
    return added


def stream_static_enrich(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated order stream joined to the static dimensions as it flows."""
    from ..streaming.aggregates import enrich_stream

    paths = run_ingest(spark, root)
    return enrich_stream(
        spark, paths.fact,
        inputs.loaded_customers(spark, root), inputs.loaded_restaurants(spark, root), inputs.loaded_drivers(spark, root),
        work_path(spark, "enrich"),
    )


def ingest_from_latest(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The ingest started at the stream's newest position at ``start``, skipping the backlog.

    The starting position per shard is saved once beside the checkpoint and reused on restart.
    """
    from ..streaming.positions import latest_positions, stream_after

    folder = work_path(spark, "ingest-latest")
    paths = IngestPaths.under(folder)
    log = _log_path(root)
    positions = latest_positions(spark, log, paths.checkpoint, start)
    for _ in range(2):  # first start, then a restart from the checkpoint
        OrderIngest(spark, paths).run_available(stream_after(read_record_stream(spark, log), positions))
    return _facts_of(spark, paths)


def _fact_stream_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    from ..streaming import aggregates

    paths = run_ingest(spark, root)
    return getattr(aggregates, name)(spark, paths.fact, work_path(spark, name))


def tumbling_5min_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming order count and value in 5-minute event-time windows over the deduplicated stream."""
    return _fact_stream_job(spark, root, "tumbling_windows")


def sliding_hourly_order_value_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming one-hour order value every five minutes over the deduplicated stream."""
    return _fact_stream_job(spark, root, "sliding_windows")


def daily_restaurant_value_stream(spark: SparkSession, root: str) -> DataFrame:
    """Continuously updated daily order value per restaurant from the deduplicated stream."""
    return _fact_stream_job(spark, root, "daily_restaurant_values")


def enriched_batch(spark: SparkSession, root: str) -> DataFrame:
    """join_order_dimensions over the ingested facts, the batch twin of the enriched stream."""
    paths = run_ingest(spark, root)
    return join_dimensions(
        _facts_of(spark, paths), inputs.loaded_customers(spark, root), inputs.loaded_restaurants(spark, root),
        inputs.loaded_drivers(spark, root),
    )


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """One row per ingest run reconciling the log with the fact table.

    records = late + repeats + appended; quarantined counts the records among them whose payload
    gave no usable order; facts is the fact table's row count, equal to appended.
    """
    paths = run_ingest(spark, root)
    totals = batch_metrics(spark, paths.metrics).agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("late").cast("bigint").alias("late"),
        F.sum("repeats").cast("bigint").alias("repeats"),
        F.sum("appended").cast("bigint").alias("appended"),
        F.count(F.lit(1)).alias("batches"),
    )
    quarantined = read_side(spark, paths.quarantine).select(F.count(F.lit(1))).scalar()
    facts = read_fact(spark, paths.fact).select(F.count(F.lit(1))).scalar()
    return totals.select("*", quarantined.alias("quarantined"), facts.alias("facts"))


def overdue_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Orders neither delivered nor cancelled within an hour of reaching the stream, for the dispatch desk."""
    alerts = OverdueOrders(spark, work_path(spark, "overdue"))
    query = alerts.start(read_record_stream(spark, _log_path(root)), {"availableNow": True})
    query.awaitTermination()
    return alerts.raised_at_end()


def recover_orders(spark: SparkSession, records: DataFrame, paths: IngestPaths) -> DataFrame:
    """Insert quarantined orders whose id is known from the record's partition key; returns the inserted rows.

    A record qualifies if its payload has no usable OrderID but some other order field. Orders that the log
    or the fact table already holds are left alone, so running this again adds nothing. Records that stay
    without an order are written to ``quarantine-left`` beside the fact table.
    """
    decoded = decode_orders(records, keep=(*ARRIVAL_ORDER, "partition_key"))
    # the producer's key is the OrderID in plain decimal text
    key = F.when(F.rlike("partition_key", F.lit(r"\A(0|-?[1-9][0-9]*)\z")), F.col("partition_key").try_cast("bigint"))
    something = F.coalesce(*[F.col(c).cast("string") for c in FACT_COLUMNS if c != "OrderID"]).isNotNull()
    # decoded once: the id of each record that has one, and all else of the few others
    others = F.struct(*[c for c in decoded.columns if c != "OrderID"])
    decoded = cut_lineage(decoded.select("OrderID", F.when(F.col("OrderID").isNull(), others).alias("_other")))
    unnamed = decoded.where("OrderID is null").select("_other.*")
    usable = cut_lineage(unnamed.where(something).withColumn("OrderID", key).where(F.col("OrderID").isNotNull()))
    first = first_per_key(usable, "OrderID", ARRIVAL_ORDER, FACT_COLUMNS)
    held = decoded.select("OrderID").where("OrderID is not null")
    folder = work_path(spark, "recovered")
    first.join(held, "OrderID", "left_anti").join(spark.read.parquet(paths.fact).select("OrderID"), "OrderID", "left_anti").select(*FACT_COLUMNS).write.parquet(folder)
    added = spark.read.parquet(folder)
    _insert(spark, paths, added)
    left = read_side(spark, paths.quarantine).join(usable.select("shard", "sequence"), ["shard", "sequence"], "left_anti")
    left.write.mode("overwrite").parquet(f"{paths.quarantine}-left")
    return added


def recover_quarantined_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders won back from the ingest's quarantine through the partition keys of their records."""
    return recover_orders(spark, tables.order_records(spark, root), run_ingest(spark, root))
