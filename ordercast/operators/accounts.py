"""Merging the accounts that one customer holds, in the dimension and in the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .identity import identity_clusters
from .keys import attach


def surviving_ids(customers: DataFrame) -> DataFrame:
    """(CustomerID, survivor): every account of the extract and the smallest id of its identity."""
    accounts = customers.select("CustomerID").where("CustomerID is not null").distinct()
    groups = identity_clusters(customers).select("CustomerID", "cluster_id")
    return accounts.join(groups, "CustomerID", "left").select("CustomerID", F.coalesce("cluster_id", "CustomerID").alias("survivor"))


def merged_customers(loaded: DataFrame, survivors: DataFrame) -> DataFrame:
    """One customer row per identity: the details of its smallest account that was loaded, and its earliest
    registration. An identity without a loaded row has just its id."""
    details = [c for c in loaded.columns if c not in ("CustomerID", "RegistrationDate")]
    own = survivors.join(loaded, "CustomerID", "left").groupBy("survivor").agg(
        F.min(F.when(F.size(F.array_compact(F.array(*[F.col(c) for c in details]))) > 0, F.struct("CustomerID", *details))).alias("row"),
        F.min("RegistrationDate").alias("RegistrationDate"), F.count_distinct("CustomerID").alias("accounts"))
    return own.select(F.col("survivor").alias("CustomerID"), *[F.col(f"row.{c}").alias(c) for c in details], "RegistrationDate", "accounts")


def moved_orders(facts: DataFrame, survivors: DataFrame) -> DataFrame:
    """Orders under the surviving ids, with ``placed_as``, the id they came with. Others stay unchanged."""
    found = attach(facts, survivors, "CustomerID")
    return found.select(*[F.coalesce("survivor", "CustomerID").alias(c) if c == "CustomerID" else F.col(c) for c in facts.columns],
                        F.col("CustomerID").alias("placed_as"))
