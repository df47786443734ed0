"""The ingest built from Spark's own stateful operators, for deployments with short triggers.

``withWatermark`` plus ``dropDuplicates`` (or ``dropDuplicatesWithinWatermark``) keep the seen
keys in the state store of the checkpoint (RocksDB when configured), which is cheaper per
micro-batch than the table-backed state of ``OrderIngest``. Its results match the slice rules
of ``OrderIngest`` when every micro-batch holds exactly one arrival slice, for example with a
five-second processing-time trigger on a live stream, or one file per slice with
``maxFilesPerTrigger=1``. It cannot choose among copies of one key inside a larger micro-batch,
which is why the backlog-friendly ``OrderIngest`` is the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import decode_orders
from ..spec import FACT_COLUMNS


def watermark(stream: DataFrame, time: str = "OrderDate", delay: str = "10 minutes") -> DataFrame:
    """Track the greatest event time minus ``delay``; later stateful operators drop rows at or before it."""
    return stream.withWatermark(time, delay)


def deduplicate(df: DataFrame, keys: tuple[str, ...] = ("OrderID",), bounded: bool = False) -> DataFrame:
    """First arrival per key across micro-batches; with ``bounded`` a key expires with the watermark."""
    return df.dropDuplicatesWithinWatermark(list(keys)) if bounded else df.dropDuplicates(list(keys))


def native_ingest_query(stream: DataFrame, fact_path: str, checkpoint: str, trigger: dict | None = None,
                        lateness: str = "10 minutes", bounded: bool = False):
    """Decode, watermark, deduplicate and append each micro-batch to ``fact_path`` (Parquet).

    Each micro-batch is written under its own ``mb`` partition with dynamic overwrite, so a
    replayed micro-batch replaces its rows.
    """
    decoded = decode_orders(stream, keep=()).select(*FACT_COLUMNS)
    if bounded:
        decoded = decoded.where(F.col("OrderID").isNotNull() & F.col("OrderDate").isNotNull())
    deduped = deduplicate(watermark(decoded, "OrderDate", lateness), bounded=bounded)

    def write(batch: DataFrame, mb: int) -> None:
        (
            batch.withColumn("mb", F.lit(mb).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mb")
            .parquet(fact_path)
        )

    return (
        deduped.writeStream.foreachBatch(write)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
