"""Readers for the Parquet tables a job works on, each taking the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .spec import RECORD_SCHEMA


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` with at least as many partitions as the cluster has task slots.

    A log stored as a few large row groups scans in a few tasks, and payload parsing is the
    expensive step that follows. Below the cluster's parallelism the rows are dealt round-robin
    to every slot; a large log already scans in many tasks and is left as it is.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def order_records(spark: SparkSession, root: str) -> DataFrame:
    """The received stream records: sequence, shard, partition_key, data (bytes), arrival_ts."""
    df = table(spark, root, "order_records")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields])


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "dim_customers")


def dim_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "dim_restaurants")


def dim_drivers(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "dim_drivers")
