"""The order record log: a sharded, keyed stream of JSON payloads kept as Parquet files.

A log folder may hold one file or many (for example one folder per shard, written by
``publish``). It can be read as a batch DataFrame or as a Structured Streaming source; the file
source replays files in modification-time order, so a log written in arrival order is read in
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import RECORD_SCHEMA

FILES_PER_TRIGGER = 200


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _normalised(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The log as a batch DataFrame of envelopes."""
    return _normalised(spark.read.schema(RECORD_SCHEMA).parquet(path))


def read_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """The log as a streaming DataFrame of envelopes with a fixed schema.

    A backlog is worked off in micro-batches of at most ``max_files_per_trigger`` files; None takes it whole.
    ``path`` may be a folder of Parquet files or a single Parquet file.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        # a one-file glob keeps the stream's base folder at the file's parent
        reader = reader.option("basePath", parent)
        path = f"{parent}/{name[:-1]}[{name[-1]}]"
    return _normalised(reader.parquet(path))


def shard_of(key: str = "partition_key", shards: int = 8):
    """Shard for a partition key: first four MD5 bytes as an unsigned integer, scaled to ``shards``.

    The same key always maps to the same shard, whatever the job's partitioning.
    """
    h = F.conv(F.substring(F.md5(F.col(key)), 1, 8), 16, 10).cast("decimal(20,0)")
    return F.floor(h * F.lit(shards) / F.lit(2**32)).cast("int")


def publish(envelopes: DataFrame, path: str, shards: int = 8) -> None:
    """Append envelopes to a log folder partitioned by shard (routing by ``shard_of`` if absent).

    Tasks write ranges of (shard, sequence), so a hot shard is written by several of them, each file in order.
    """
    df = envelopes if "shard" in envelopes.columns else envelopes.withColumn("shard", shard_of("partition_key", shards))
    place = [c for c in ("shard", "sequence") if c in df.columns]
    df.repartitionByRange(*place).sortWithinPartitions(*place).write.mode("append").partitionBy("shard").parquet(path)
