"""Documents with equal texts, found by comparing whole texts without letting one text fill a task.

1. Every text gets a digest. The few digests that hold at least one thousandth of all rows are *common*.
2. Rows meet by digest and text. Each task first merges its own copies, so a text leaves it once. What
   remains of a common digest is dealt over several salted groups; any other digest has one group.
3. The winners of the salted groups meet once more, again by digest and text.

A digest only routes rows: texts are equal when their full content is. Where different texts share a
digest, documents find their group by the text instead. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .skew import join_by_key

COMMON_SHARE = 1000
SALTS = 64

# A single space stays as it is, so most texts are copied without a change.
_SPACES = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACES, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _winners(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     normalise: Callable[[Column], Column] = one_space, digest: Callable[[Column], Column] = sha256,
                     salts: int = SALTS) -> DataFrame:
    """One row per document: its id, ``digest`` of its normalised text, ``keep_id`` (the smallest id among
    equal texts), ``group_size``, and ``kept``, which is true for the document with that id.

    Null and empty texts are equal to each other. Rows that repeat the smallest id of their group count as
    one document and all stay. A row without an id stays only if no equal text has one; its ``keep_id`` is
    null then.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalise(F.col(text_col)).alias("content")).withColumn("digest", digest(F.col("content")))
    digests = cut_lineage(texts.select("id", "digest"))
    copies = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    # each holds a thousandth of all rows or more, so there are a thousand at most
    common = F.broadcast(copies.filter(F.col("copies") * COMMON_SHARE >= digests.count()).select("digest", F.lit(True).alias("common")))
    dealt = texts.join(common, "digest", "left").select(
        "digest", "content", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.when(F.col("common"), F.pmod(F.spark_partition_id(), F.lit(salts))).alias("salt"))
    merged = _winners(dealt, ["digest", "content", "salt"])
    whole = merged.filter("salt is null").select("digest", "keep_id", "group_size")
    salted = _winners(merged.filter("salt is not null"), ["digest", "content"]).drop("content")
    placed = _placed(texts, digests, cut_lineage(whole.union(salted)))
    return placed.select(F.col("id").alias(id_col), "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def _placed(texts: DataFrame, digests: DataFrame, groups: DataFrame) -> DataFrame:
    """Every document with its group. ``groups`` has one row for each text."""
    clashing = cut_lineage(groups.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("digest"))
    if clashing.isEmpty():
        return join_by_key(digests, groups, ["digest"])
    alone = join_by_key(digests, groups.join(clashing, "digest", "left_anti"), ["digest"])
    others = texts.join(clashing, "digest", "left_semi")
    found = _winners(others.select("digest", "content", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size")), ["digest", "content"])
    return alone.unionByName(join_by_key(others, found, ["digest", "content"]).drop("content"))


# DuckDB statement of the documents' duplicates over the documents table.
EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""
