"""Shards of equal row counts that keep equal texts together, by balanced label propagation.

Documents start where a hash of their id puts them, so copies of a text are scattered. In each round,
linked documents that haven't settled ask for the shard that holds most of their neighbours among those
with room; where a shard is asked for more than it has room for, a share of the groups is let in and the
others ask again. At last, all rows are put in order of their shard and cut into equal runs. That makes
sizes exact and splits at most one group at each cut. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import equal_buckets, global_row_number
from ..session import cut_lineage
from .skew import join_by_key

SHARDS = 24
ROUNDS = 4
ROW_BYTES = 8


def _settle(groups: DataFrame, singles: DataFrame, total: int, shards: int, rounds: int) -> DataFrame:
    """(a, b, n, label): the shard each group of equal texts asks for and gets.

    ``groups`` has one row for each group and shard that holds members of it; ``singles`` the number of
    documents without copies in each shard.
    """
    capacity = total / shards
    room = F.broadcast(singles.select("shard", (F.lit(capacity) - F.col("singles")).alias("room")))  # one row for each shard
    unsettled, settled = groups, None
    for turn in range(rounds):
        asked = unsettled.join(room, "shard").groupBy("a", "b").agg(
            F.sum("held").alias("n"),
            F.max_by("shard", F.struct(F.col("room") > 0, "held", "room", "shard")).alias("label"))
        asked = cut_lineage(asked)
        wanted = asked.groupBy("label").agg(F.sum("n").alias("wanted"))
        share = room.join(wanted, F.col("shard") == F.col("label"), "left").select(
            "shard", "room", (F.greatest("room", F.lit(0)) / F.greatest("wanted", F.lit(1))).alias("share"))
        draw = F.pmod(F.xxhash64(F.lit(turn), "a", "b"), F.lit(1_000_000)) / 1_000_000
        answer = asked.join(F.broadcast(share.withColumnRenamed("shard", "label")), "label").withColumn(
            "in", (draw < F.col("share")) | F.lit(turn == rounds - 1))
        answer = cut_lineage(answer)
        let_in = answer.filter("in").select("a", "b", "n", "label")
        settled = let_in if settled is None else settled.union(let_in)
        taken = let_in.groupBy(F.col("label").alias("shard")).agg(F.sum("n").alias("taken"))
        room = F.broadcast(cut_lineage(share.join(taken, "shard", "left").select(
            "shard", (F.col("room") - F.coalesce("taken", F.lit(0))).alias("room"))))
        unsettled = unsettled.join(answer.filter("not in").select("a", "b"), ["a", "b"], "left_semi")
    return settled


def shard_documents(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its size in bytes (8 more than the UTF-8 text), the text's CRC-32, its shard
    from 0, and its slot in the shard, gapless from 0.

    Row counts of shards differ by at most one. A null text counts as an empty one. Rows with a null or
    repeated id are placed like any other.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
        .withColumn("shard", F.pmod(F.xxhash64(F.lit("start"), "id"), F.lit(shards)).cast("int")))
    held = cut_lineage(rows.groupBy("a", "b", "shard").agg(F.count(F.lit(1)).alias("held")))
    sizes = held.groupBy("a", "b").agg(F.sum("held").alias("n"))
    linked = held.join(sizes.filter("n > 1").select("a", "b"), ["a", "b"])
    every = docs.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    alone = held.join(sizes.filter("n = 1").select("a", "b"), ["a", "b"]).groupBy("shard").agg(F.sum("held").alias("singles"))
    singles = cut_lineage(every.join(alone, "shard", "left").fillna(0))
    total = rows.count()
    groups = _settle(linked, singles, total, shards, rounds)
    placed = join_by_key(rows, groups, ["a", "b"], "left").withColumn("label", F.coalesce("label", "shard")).drop("n", "shard")
    numbered = global_row_number(placed, [F.col(c) for c in ("label", "a", "b", "id")], "position")
    shard = equal_buckets(F.col("position"), F.lit(total), shards) - 1 if total >= shards else (F.col("position") - 1).cast("int")
    small, larger = divmod(total, shards)
    start = F.col("shard") * small + F.least(F.col("shard"), F.lit(larger))
    return numbered.withColumn("shard", shard).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("position") - 1 - start).cast("bigint").alias("slot"))
