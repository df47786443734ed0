"""First-arrival fact rows: one row per order from the record that reached the stream first.

This is the batch view of the fact table that every order report starts from. The choice per
OrderID is a ``min`` over a struct whose leading fields are the arrival order (arrival_ts, shard,
sequence), so Spark combines copies map-side before the shuffle: an order resent millions of times
is reduced inside each task and only one row per task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import decode_orders
from ..spec import FACT_COLUMNS

ARRIVAL_ORDER = ("arrival_ts", "shard", "sequence")


def first_per_key(decoded: DataFrame, key: str, order: tuple[str, ...], carry: list[str],
                  drop_null_key: bool = False) -> DataFrame:
    """For each ``key`` keep the row that is smallest by ``order``; returns ``key`` + ``carry``.

    Implemented as a grouped ``min(struct(order..., carry...))``, which Spark aggregates partially
    before the shuffle, so a hot key never gathers in one task. With ``drop_null_key`` the group
    of rows without a key is removed after the aggregation, through a copy of the key inside the
    struct: a filter on the grouping key itself would be pushed below the aggregation and make
    Spark evaluate the key's expression (a JSON parse) twice.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      F.col(key).alias("_key"),
                      *[F.col(c).alias(c) for c in carry if c != key])
    best = decoded.groupBy(key).agg(F.min(packed).alias("_best"))
    if drop_null_key:
        best = best.where(F.col("_best._key").isNotNull())
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in carry])


def first_arrival_orders(records: DataFrame) -> DataFrame:
    """One row per non-null OrderID with the ten fact columns of its first-arriving record.

    Later copies of an order (exact repeats, changed status or tip) are ignored; nothing is
    dropped for lateness; off-list values, nulls and orphan ids are kept as decoded.
    """
    decoded = decode_orders(records, keep=ARRIVAL_ORDER)
    return first_per_key(decoded, "OrderID", ARRIVAL_ORDER, FACT_COLUMNS, drop_null_key=True)
