"""Dimensions that keep their old versions, so an order can be read with the details valid at its time.

Versions that have ended never change: each extract adds a folder of the versions it ends and a
folder of those valid from then on. An extract counts as loaded once the second one is whole.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..spec import DIMENSIONS, TableSpec
from ..streaming.ingest import partition_ids, path_exists

_NAMES = {"dimCustomers": "CustomerName", "dimRestaurants": "RestaurantName", "dimDeliveryDrivers": "DriverName"}
_EPOCH = dt.date(1970, 1, 1)


def _loaded(spark: SparkSession, table: str) -> list[int]:
    """Days, counted from 1970, of the extracts that were loaded whole."""
    return sorted(n for n in partition_ids(spark, f"{table}/valid", "day") if path_exists(spark, f"{table}/valid/day={n}/_SUCCESS"))


def load_extract(spark: SparkSession, table: str, extract: DataFrame, spec: TableSpec, day: dt.date) -> None:
    """Bring the dimension at ``table`` up to the extract of ``day``, which has one row for each id.

    A version starts where an extract adds an id, brings it back or changes any column, and ends where one
    changes or lacks it, at midnight UTC. An extract that isn't newer than the last one loaded changes nothing.
    Rows without an id are left out.
    """
    number, loaded = (day - _EPOCH).days, _loaded(spark, table)
    if loaded and number <= loaded[-1]:
        return
    key = spec.primary_key
    midnight = F.timestamp_micros(F.lit(number * 86_400_000_000))

    def packed(rows: DataFrame, name: str, *others: str) -> DataFrame:
        return rows.select(key, F.struct(*[c for c in spec.names if c != key]).alias(name), *others)

    new = packed(extract.where(F.col(key).isNotNull()), "new")
    if loaded:
        old = packed(spark.read.parquet(f"{table}/valid/day={loaded[-1]}"), "old", "valid_from")
        # a missing row is null, unlike a row of nulls
        both = cut_lineage(old.join(new, key, "full").withColumn("same", F.col("old").eqNullSafe(F.col("new"))))
        both.where("old is not null and not same").select(key, "old.*", "valid_from", midnight.alias("valid_to")).write.mode("overwrite").parquet(f"{table}/ended/day={number}")
        valid = both.where("new is not null").select(key, "new.*", F.when(F.col("same"), F.col("valid_from")).otherwise(midnight).alias("valid_from"))
    else:
        valid = new.select(key, "new.*", midnight.alias("valid_from"))
    valid.write.mode("overwrite").parquet(f"{table}/valid/day={number}")


def versions(spark: SparkSession, table: str) -> DataFrame:
    """All versions with all columns, ``valid_from`` and ``valid_to`` (null while valid)."""
    loaded = _loaded(spark, table)
    valid = spark.read.parquet(f"{table}/valid/day={loaded[-1]}").withColumn("valid_to", F.lit(None).cast("timestamp"))
    ended = [f"{table}/ended/day={n}" for n in loaded[1:]]
    return valid.unionByName(spark.read.parquet(*ended)) if ended else valid


def orders_by_version(facts: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``known`` versions with ``orders``, the number of orders placed while each was valid."""
    spans = known.select(key, "valid_from", "valid_to")
    placed = facts.select(key, "OrderDate").join(spans, key).where(
        (F.col("OrderDate") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("OrderDate") < F.col("valid_to"))))
    counts = placed.groupBy(key, "valid_from").agg(F.count(F.lit(1)).alias("orders"))
    return known.join(counts, [key, "valid_from"], "left").fillna(0, "orders")


def refresh_history(spark: SparkSession, folder: str, extracts: dict[dt.date, dict[str, DataFrame]], facts: DataFrame) -> DataFrame:
    """Load extracts (by day and table name) in turn; one row per version with its number of orders."""
    for day in sorted(extracts):
        for spec in DIMENSIONS:
            load_extract(spark, f"{folder}/{spec.name}", extracts[day][spec.name], spec, day)
    placed = cut_lineage(facts.select("OrderDate", *[spec.primary_key for spec in DIMENSIONS]))
    return reduce(DataFrame.unionByName, [
        orders_by_version(placed, versions(spark, f"{folder}/{spec.name}"), spec.primary_key).select(
            F.lit(spec.name).alias("table_name"), F.col(spec.primary_key).alias("id"), F.col(_NAMES[spec.name]).alias("name"),
            "valid_from", "valid_to", "orders")
        for spec in DIMENSIONS])
