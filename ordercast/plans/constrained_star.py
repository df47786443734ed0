"""A star whose declared keys hold: unique dimension keys, and a parent row for every id an order refers to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimensions as dims
from ..operators.keys import foreign_key_orphans
from ..spec import DIMENSIONS, FACT_ORDERS, TableSpec
from . import inputs
from .warehouse import Warehouse, create_star_tables, extracts_under, insert_facts, replace_from_stage, scratch_warehouse


class KeyViolation(ValueError):
    """A declared key doesn't hold, so nothing was published."""


def complete_dimension(loaded: DataFrame, facts: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key: a whole row of ``loaded``, or a placeholder with only the id where orders refer to a
    missing one. Adds ``loaded_rows``, the key's rows in ``loaded``, and ``orders``, the orders that refer to it.
    """
    key = spec.primary_key
    others = [c for c in spec.names if c != key]
    one = loaded.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("loaded_rows"), F.max(F.struct(*others)).alias("row"))
    referred = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("orders"))
    return one.join(referred, key, "full").select(
        key, *[F.col(f"row.{c}").alias(c) for c in others], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded_rows", "orders")])


def check_keys(facts: DataFrame, parents: dict[str, DataFrame]) -> None:
    """Raise ``KeyViolation`` if a primary key of the star is null or repeated, or a foreign key has no parent."""
    for key, rows in [(FACT_ORDERS.primary_key, facts), *parents.items()]:
        repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col(key).isNull() | (F.col("rows") > 1))
        if not repeated.isEmpty():
            raise KeyViolation(f"{key} is null or repeated: {repeated.first()[key]}")
    orphan = foreign_key_orphans(facts, parents).first()
    if orphan:
        raise KeyViolation(f"order {orphan.OrderID} refers to the missing {orphan.fk_column} {orphan.fk_value}")


def build_star(spark: SparkSession, wh: Warehouse, facts: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """Write the star to ``wh`` from orders and loaded dimension rows (by table name); one row per dimension row written.

    Everything is staged first. The tables are replaced only after all declared keys were checked on the
    staged rows, so a star with a broken key never gets published.
    """
    facts.write.mode("overwrite").parquet(wh.staging_path(FACT_ORDERS))
    facts = spark.read.parquet(wh.staging_path(FACT_ORDERS))
    staged = []
    for spec in DIMENSIONS:
        complete_dimension(loaded[spec.name], facts, spec).write.mode("overwrite").parquet(wh.staging_path(spec))
        staged.append((spec, spark.read.parquet(wh.staging_path(spec))))
    check_keys(facts, {spec.primary_key: rows for spec, rows in staged})
    create_star_tables(spark, wh)
    for spec in DIMENSIONS:
        replace_from_stage(spark, wh, spec)
    insert_facts(wh, facts)
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(spec.name).alias("table_name"), F.col(spec.primary_key).alias("id"), "loaded_rows", "orders") for spec, rows in staged])


def build_constrained_star(spark: SparkSession, root: str) -> DataFrame:
    """The whole star built from the record log and the extracts, with its declared keys checked before publishing."""
    extracts = extracts_under(spark, root)
    loaded = {spec.name: dims.load_dimension(extracts[spec.name], spec)[0] for spec in DIMENSIONS}
    return build_star(spark, scratch_warehouse(spark, "constrained"), inputs.facts(spark, root), loaded)
