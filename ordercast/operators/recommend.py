"""Restaurants for each customer's next order, learned from what all customers ordered.

A customer's taste is taken as a draw around everybody's: someone with n orders, k of them at a restaurant
that takes the share p of all orders, is expected to order there next with probability
(k + c * p) / (n + c). The weight c says how alike customers are. It is learned from how often two orders
of one customer go to the same restaurant, compared with two orders of any customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_ALIKE = 1e6  # the weight if customers differ no more than chance would have it


def _weight(tastes: DataFrame, popularity: DataFrame) -> float:
    """The weight c of everybody's taste, from two sums over all customers and restaurants."""
    n, k = F.col("orders"), F.col("own")
    same = tastes.where("orders > 1").agg((F.sum(k * (k - 1) / (n - 1)) / F.sum("own")).alias("same")).first()[0]
    chance = popularity.agg(F.sum(F.col("share") * F.col("share"))).first()[0]
    if same is None or same <= chance:
        return _ALIKE
    return min((1 - same) / (same - chance), _ALIKE)


def recommend(orders: DataFrame, count: int = 5) -> DataFrame:
    """``count`` restaurants for each customer with two orders or more, tested on the last of them.

    That order (by OrderDate, then OrderID) is hidden from the learning. One row per customer and ``rank``,
    with ``score``, the probability above, and ``hit``, whether the hidden order went to the restaurant.

    Restaurants that a customer doesn't know are ranked by their popularity. So the best ones are among the
    customer's own and the ``count`` most popular of all, and no others are looked at.
    """
    placed = orders.where(F.col("CustomerID").isNotNull() & F.col("RestaurantID").isNotNull() & F.col("OrderDate").isNotNull())
    visits = cut_lineage(placed.groupBy("CustomerID", "RestaurantID").agg(F.count(F.lit(1)).alias("own"), F.max(F.struct("OrderDate", "OrderID")).alias("last")))
    customers = visits.groupBy("CustomerID").agg(F.sum("own").alias("total"), F.max_by("RestaurantID", "last").alias("hidden"))
    customers = cut_lineage(customers.select("CustomerID", F.when(F.col("total") > 1, F.col("hidden")).alias("hidden"),
                                             (F.col("total") - (F.col("total") > 1).cast("int")).alias("orders")))
    known = visits.join(customers, "CustomerID").withColumn("own", F.col("own") - F.coalesce((F.col("RestaurantID") == F.col("hidden")).cast("int"), F.lit(0)))
    tastes = cut_lineage(known.where("own > 0").select("CustomerID", "RestaurantID", "own", "orders", "hidden"))

    learned = tastes.groupBy("RestaurantID").agg(F.sum("own").alias("sales"))
    popularity = cut_lineage(learned.select("RestaurantID", (F.col("sales") / F.lit(float(tastes.agg(F.sum("own")).first()[0] or 1))).alias("share")))
    weight = _weight(tastes, popularity)
    top = F.broadcast(popularity.orderBy(F.desc("share"), "RestaurantID").limit(count).agg(F.collect_list("RestaurantID").alias("tops")).select(F.lit(1).alias("one"), "tops"))

    tested = customers.where("hidden is not null")
    popular = tested.withColumn("one", F.lit(1)).join(top, "one").select("CustomerID", F.explode("tops").alias("RestaurantID"), F.lit(0).cast("bigint").alias("own"), "orders", "hidden")
    candidates = tastes.where("hidden is not null").unionByName(popular).groupBy("CustomerID", "RestaurantID").agg(
        F.max("own").alias("own"), F.max("orders").alias("orders"), F.max("hidden").alias("hidden"))
    scored = candidates.join(popularity, "RestaurantID").withColumn("score", (F.col("own") + weight * F.col("share")) / (F.col("orders") + weight))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("CustomerID").orderBy(F.desc("score"), "RestaurantID")))
    return ranked.where(F.col("rank") <= count).select("CustomerID", "rank", "RestaurantID", "score", (F.col("RestaurantID") == F.col("hidden")).alias("hit"))
