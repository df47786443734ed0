"""Appending fact rows to a relational warehouse table over JDBC.

Plain JDBC appends are at-least-once: a retried micro-batch is inserted again. Use the
idempotent Parquet sink of the ingest when exactly-once is needed, or load from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import FACT_ORDERS, TableSpec


def jdbc_column_types(spec: TableSpec) -> str:
    """Column types for ``createTableColumnTypes``; timestamps are stored without a time zone."""
    parts = []
    for c in spec.columns:
        sql = c.sql_type if c.kind != "timestamp" else "TIMESTAMP"
        parts.append(f"{c.name} {sql}")
    return ", ".join(parts)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                spec: TableSpec = FACT_ORDERS, batch_size: int = 10_000) -> None:
    """Append rows in spec order; the table is created from the spec if it does not exist.

    OrderDate is written as its UTC wall-clock time (a timestamp without time zone).
    """
    ordered = df.select(*[
        F.col(c.name).cast("timestamp_ntz").alias(c.name) if c.kind == "timestamp" else F.col(c.name)
        for c in spec.columns
    ])
    writer = (
        ordered.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("createTableColumnTypes", jdbc_column_types(spec))
        .mode("append")
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("preferTimestampNTZ", True)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
