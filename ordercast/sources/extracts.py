"""Dimension extracts as delivered: CSV files with a header line, or Parquet tables of text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..spec import TableSpec


MALFORMED = "_malformed"  # the whole line, where it has too few or too many fields


def extract_text_schema(spec: TableSpec) -> T.StructType:
    """Every extract column read as text, in header order; typing happens in the loader."""
    return T.StructType([T.StructField(c.name, T.StringType(), True) for c in spec.columns])


def read_extract_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A comma-separated extract with one header line and double-quote quoting.

    Inner quotes are doubled (``""``). Columns are taken by position. The file is not
    ``multiLine``, so Spark splits it across tasks like any other large CSV. A line with too few or
    too many fields is kept in the column ``MALFORMED``, and the loader quarantines it.
    """
    return (
        spark.read.schema(extract_text_schema(spec).add(MALFORMED, "string"))
        .option("columnNameOfCorruptRecord", MALFORMED)
        .option("columnPruning", False)  # fields are counted only if all are parsed
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def write_extract_csv(df: DataFrame, path: str) -> None:
    """Write an extract in the same CSV dialect (header, double-quote quoting, doubled quotes)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_extract_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
