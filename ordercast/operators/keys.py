"""Declared keys made checkable: primary-key violations, foreign-key orphans, dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..spec import TableSpec


def attach(rows: DataFrame, attributes: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``rows`` with the columns of ``attributes``, which has one row for each key.

    The attributes are written first. Both sides of the join then come straight from a shuffle, and only
    so can adaptive execution split the partition of a key that very many rows have.
    """
    return rows.join(cut_lineage(attributes), key, how)


def primary_key_violations(raw: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """Key values that are null or repeated, with their row count and distinct full-row count."""
    key = spec.primary_key
    everything = F.struct(*[F.col(c) for c in raw.columns])
    per = raw.groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(everything).alias("distinct_rows")
    )
    return per.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"), F.col("key_value").cast("bigint").alias("key_value"), "rows", "distinct_rows"
    )


def foreign_key_orphans(facts: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null foreign key has no parent row, one row per (OrderID, column).

    ``parents`` maps a fact column to the parent table holding a key column of the same name.
    Each check is an anti-join against the parent as it is: repeated parent rows change nothing, and
    without an aggregate in between a hot key can be split.
    """
    parts = []
    for column, parent in parents.items():
        keys = parent.select(F.col(column)).where(F.col(column).isNotNull())
        orphans = facts.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(orphans.select("OrderID", F.lit(column).alias("fk_column"), F.col(column).cast("bigint").alias("fk_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_dimensions(facts: DataFrame, customers: DataFrame, restaurants: DataFrame, drivers: DataFrame,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One wide row per order and matching dimension rows, keeping orders without a match.

    Left joins on the three foreign keys; a key with several dimension rows multiplies the
    order's rows. Join strategy is left to AQE: a side is broadcast only when its measured size
    is under the threshold, and skewed keys (a hot customer) are split by the skew-join rule.
    ``keep`` names further fact columns to carry along.
    """
    c = customers.select("CustomerID", "CustomerName", "CustomerEmail", "RegistrationDate")
    r = restaurants.select("RestaurantID", "RestaurantName", "CuisineType", "RestaurantRating")
    d = drivers.select("DriverID", "DriverName", "DriverVehicleType", "DriverRating")
    wide = facts.join(c, "CustomerID", "left").join(r, "RestaurantID", "left").join(d, "DriverID", "left")
    return wide.select(
        "OrderID", "CustomerID", "RestaurantID", "DriverID", "OrderDate", "DeliveryTime", "OrderValue",
        "DeliveryFee", "TipAmount", "OrderStatus", "CustomerName", "CustomerEmail", "RegistrationDate",
        "RestaurantName", "CuisineType", "RestaurantRating", "DriverName", "DriverVehicleType", "DriverRating", *keep,
    )
