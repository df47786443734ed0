"""Version history of keyed records: each state of an order with the time span in which it was the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..spec import FACT_COLUMNS
from .ordered import running_per_key

_VALUES = [c for c in FACT_COLUMNS if c != "OrderID"]


def order_versions(decoded: DataFrame) -> DataFrame:
    """One row per order and version, from decoded records with ``arrival_ts``, ``shard`` and ``sequence``.

    A record starts a version if it is the order's first or differs in any field from the one before; null
    equals null. Records are compared with their neighbour inside minutes of arrival, so an order that is
    sent over and over is spread over many tasks; after that, only the first record of each version is left.
    """
    state = F.struct(*_VALUES).alias("state")
    records = cut_lineage(decoded.select("OrderID", "arrival_ts", F.struct("shard", "sequence").alias("tie"), state)).where("OrderID is not null")
    ordered = running_per_key(records, "OrderID", "arrival_ts", "tie", {}, {"before": "state"})
    starts = cut_lineage(
        ordered.where((F.col("position") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
        .select("OrderID", "arrival_ts", "tie", "state", F.col("position").alias("at")))
    versions = cut_lineage(running_per_key(starts, "OrderID", "arrival_ts", "tie", {}).withColumnRenamed("position", "version"))
    following = versions.select("OrderID", (F.col("version") - 1).alias("version"), F.col("arrival_ts").alias("valid_to"), F.col("at").alias("next_at"))
    totals = records.groupBy("OrderID").agg(F.count(F.lit(1)).alias("total"))
    every = versions.join(following, ["OrderID", "version"], "left").join(cut_lineage(totals), "OrderID")
    return every.select(
        "OrderID", "version", *[F.col(f"state.{c}").alias(c) for c in _VALUES], F.col("arrival_ts").alias("valid_from"), "valid_to",
        (F.coalesce("next_at", F.col("total") + 1) - F.col("at")).alias("records"))
