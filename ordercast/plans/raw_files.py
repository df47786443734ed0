"""Dimension loads from CSV files as they are delivered, damaged records set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv_records import read_csv_records
from ..spec import DIMENSIONS, EXTRACT_OF
from .warehouse import Warehouse, load_dimension_table


def load_csv_files(spark: SparkSession, wh: Warehouse, paths: dict[str, str]) -> DataFrame:
    """Load the dimension tables of ``wh`` from CSV files, given by extract name.

    Only records with the right number of fields go on to the dimension loads. The others are written with
    their status to ``_damaged`` under the warehouse. Returns every record: ``table_name``, ``id`` (its
    first field), ``fields`` and ``status``.
    """
    every = []
    for spec in DIMENSIONS:
        extract = EXTRACT_OF[spec.name]
        folder = f"{wh.location}/_records/{extract}"
        read_csv_records(spark, paths[extract], len(spec.columns)).write.parquet(folder)
        records = spark.read.parquet(folder)
        records.where("status != 'ok'").write.parquet(f"{wh.location}/_damaged/{extract}")
        good = records.where("status = 'ok'").select(*[F.get("fields", k).alias(name) for k, name in enumerate(spec.names)])
        load_dimension_table(spark, wh, good, spec)
        every.append(records.select(F.lit(extract).alias("table_name"), F.get("fields", 0).try_cast("bigint").alias("id"), "fields", "status"))
    return reduce(DataFrame.unionByName, every)
