"""Customer identity resolution: accounts linked by a shared normalised email or phone.

Links are kept as (match key, customer id) memberships rather than id pairs, so a key shared by
many accounts costs one row per account. Connected components are found by min-label
propagation over those memberships: each round every key takes the smallest label among its
members, every account the smallest label among its keys and then the label of the account that
this label names, until no label changes. So rounds grow with the logarithm of the longest chain.
Groups are aggregated map-side first, so a hot key is combined before the shuffle. What a key's
members then share is written before it is joined back to them, so a key that very many accounts
share is split over tasks. Labels are checkpointed to the shared folder between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.normalize import email_key, phone_key
from ..session import cut_lineage
from .keys import attach


def match_keys(customers: DataFrame) -> DataFrame:
    """Distinct (kind, key, CustomerID) memberships from the email and phone keys."""
    emails = customers.select(F.lit("email").alias("kind"), email_key("CustomerEmail").alias("key"), "CustomerID")
    phones = customers.select(F.lit("phone").alias("kind"), phone_key("CustomerPhone").alias("key"), "CustomerID")
    return emails.unionByName(phones).where(F.col("key").isNotNull() & F.col("CustomerID").isNotNull()).distinct()


def duplicate_pairs(customers: DataFrame) -> DataFrame:
    """Pairs id_a < id_b sharing an email key or a phone key, with what they share.

    The output itself has one row per pair, so a key shared by m accounts contributes
    m(m-1)/2 rows; identity clusters (below) avoid pairs altogether.
    """
    m = match_keys(customers)
    a = m.select("kind", "key", F.col("CustomerID").alias("id_a"))
    b = m.select("kind", "key", F.col("CustomerID").alias("id_b"))
    pairs = a.join(b, ["kind", "key"]).where(F.col("id_a") < F.col("id_b"))
    per = pairs.groupBy("id_a", "id_b").agg(
        F.max((F.col("kind") == "email").cast("int")).alias("_e"), F.max((F.col("kind") == "phone").cast("int")).alias("_p")
    )
    match_on = F.when((F.col("_e") == 1) & (F.col("_p") == 1), F.lit("both")).when(F.col("_e") == 1, F.lit("email")).otherwise(F.lit("phone"))
    return per.select("id_a", "id_b", match_on.alias("match_on"))


def identity_clusters(customers: DataFrame) -> DataFrame:
    """CustomerID, cluster_id (smallest id in its component), cluster_size; linked ids only."""
    members = cut_lineage(match_keys(customers).select(F.concat_ws(":", "kind", "key").alias("g"), "CustomerID"))
    # keys with a single account link nothing
    sizes = members.groupBy("g").agg(F.count(F.lit(1)).alias("_n"))
    links = cut_lineage(attach(members, sizes.where(F.col("_n") > 1).select("g"), "g", "inner"))
    labels = cut_lineage(links.select("CustomerID").distinct().withColumn("label", F.col("CustomerID")))
    changed = True
    while changed:
        group_min = links.join(labels, "CustomerID").groupBy("g").agg(F.min("label").alias("gl"))
        proposed = attach(links, group_min, "g", "inner").groupBy("CustomerID").agg(F.min("gl").alias("new"))
        lowered = cut_lineage(labels.join(proposed, "CustomerID").select("CustomerID", F.col("label").alias("old"), F.least("label", "new").alias("label")))
        # a label is an account too: taking over that account's label doubles the distance covered
        onward = lowered.select(F.col("CustomerID").alias("label"), F.col("label").alias("next"))
        updated = cut_lineage(lowered.join(onward, "label").select("CustomerID", "old", F.col("next").alias("label")))
        changed = not updated.where("label < old").isEmpty()
        labels = updated.drop("old")
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return attach(labels, sized, "label", "inner").where(F.col("cluster_size") >= 2).select(
        "CustomerID", F.col("label").alias("cluster_id"), "cluster_size"
    )
