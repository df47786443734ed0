"""A current-state order table kept by merging every record by OrderID, later records winning.

Each micro-batch reduces its records to one row per OrderID (the last in arrival order, plus the
record count) and stores them as its changes. Changes are merged into the table every few
micro-batches, so a merge doesn't rewrite the table for each of them, and reading looks at the
table and a bounded number of changes. A replayed micro-batch overwrites its own changes and merges
from the table before it, so replaying leaves the result as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import decode_orders
from ..operators.first_arrival import ARRIVAL_ORDER
from ..spec import FACT_COLUMNS
from .ingest import overwrite_partitions, partition_ids, path_exists

_MB = "mb"
_VALUES = [c for c in FACT_COLUMNS if c != "OrderID"]
MERGE_EVERY = 20


def _reduce(decoded: DataFrame) -> DataFrame:
    packed = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], *[F.col(c) for c in _VALUES])
    reduced = decoded.groupBy("OrderID").agg(
        F.max(packed).alias("last"), F.count(F.lit(1)).alias("records"), F.count("OrderID").alias("_keyed")
    )
    # dropped through an aggregate so the filter is not pushed below the payload parse
    return reduced.where(F.col("_keyed") > 0).drop("_keyed")


def _merged(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """One row per OrderID: its last record and record count, as of micro-batch ``upto`` (default: the newest)."""
    versions = [v for v in partition_ids(spark, f"{table}/orders", "upto")
                if (upto is None or v < upto) and path_exists(spark, f"{table}/orders/upto={v}/_SUCCESS")]
    base = max(versions, default=-1)
    changes = spark.read.parquet(f"{table}/changes").where(F.col(_MB) > base)
    if upto is not None:
        changes = changes.where(F.col(_MB) <= upto)
    rows = changes.drop(_MB)
    if versions:
        rows = rows.unionByName(spark.read.parquet(f"{table}/orders/upto={base}"))
    return rows.groupBy("OrderID").agg(F.max("last").alias("last"), F.sum("records").alias("records"))


def merge_writer(table: str, merge_every: int = MERGE_EVERY):
    """foreachBatch body: store a micro-batch's changes, and merge them into the table when it is time."""

    def write(batch: DataFrame, mb: int) -> None:
        reduced = _reduce(decode_orders(batch, keep=ARRIVAL_ORDER))
        overwrite_partitions(reduced.withColumn(_MB, F.lit(mb).cast("bigint")), f"{table}/changes", [_MB])
        if (mb + 1) % merge_every == 0:
            _merged(batch.sparkSession, table, mb).write.mode("overwrite").parquet(f"{table}/orders/upto={mb}")

    return write


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """One row per OrderID: fields of its last record, updates (records - 1) and last_arrival."""
    return _merged(spark, table).select(
        "OrderID", *[F.col(f"last.{c}").alias(c) for c in _VALUES],
        (F.col("records") - 1).cast("bigint").alias("updates"), F.col("last.arrival_ts").alias("last_arrival"),
    )


def run_state_query(stream: DataFrame, table: str, checkpoint: str, merge_every: int = MERGE_EVERY) -> None:
    query = (
        stream.writeStream.foreachBatch(merge_writer(table, merge_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
