"""Shared inputs of the reports: first-arrival facts and the loaded dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..operators import dimensions as dims
from ..operators.first_arrival import first_arrival_orders
from ..spec import DIM_CUSTOMERS, DIM_DRIVERS, DIM_RESTAURANTS


def facts(spark: SparkSession, root: str) -> DataFrame:
    """First-arrival fact rows of the order stream under ``root``."""
    return first_arrival_orders(tables.order_records(spark, root))


def loaded_customers(spark: SparkSession, root: str) -> DataFrame:
    return dims.load_dimension(tables.dim_customers(spark, root), DIM_CUSTOMERS)[0]


def loaded_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return dims.load_dimension(tables.dim_restaurants(spark, root), DIM_RESTAURANTS)[0]


def loaded_drivers(spark: SparkSession, root: str) -> DataFrame:
    return dims.load_dimension(tables.dim_drivers(spark, root), DIM_DRIVERS)[0]
