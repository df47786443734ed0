"""Removal of long lines that many documents share, such as licence headers and navigation text.

Lines are compared by a key: the line without surrounding ASCII white space, A-Z lower-cased. A key
of at least ``min_length`` characters in at least ``min_documents`` documents keeps its lines only in
the document with the largest id. Everything runs on 128-bit hashes of keys and line positions; the
texts themselves move once, to meet the positions of their dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .skew import join_by_key

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines(text: Column) -> Column:
    """The text cut at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """One row for each long line: id, position, and two independent hashes of its key."""
    keys = F.transform(lines(F.col("text")), lambda line, at: F.struct(at.alias("at"), line_key(line).alias("key")))
    long = F.filter(keys, lambda line: F.char_length(line["key"]) >= min_length)
    return docs.select("id", F.explode(F.transform(long, lambda line: F.struct(
        line["at"].alias("at"), F.xxhash64(line["key"]).alias("a"), F.xxhash64(F.lit(1), line["key"]).alias("b"))))
        .alias("line")).select("id", "line.*")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text_col``, plus ``n_lines`` and ``n_dropped``.

    All other columns stay. A document that keeps no line, or had a null text, gets an empty text.
    Rows that share an id count as one document and lose the same lines only where both hold them.
    Rows without an id lose nothing.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = _hashed_lines(named.filter("id is not null"), min_length)
    # copies of a line inside one document meet before the shuffle
    holders = found.select("a", "b", "id").distinct()
    shared = holders.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper"))
    shared = shared.filter(F.col("documents") >= min_documents).drop("documents")
    dropped = join_by_key(found, shared, ["a", "b"]).filter("id != keeper")
    positions = dropped.groupBy("id").agg(F.collect_set("at").alias("_dropped")).withColumnRenamed("id", id_col)
    both = docs.join(positions, id_col, "left")
    every = lines(F.col(text_col))

    def kept(parts: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(parts["lines"]) - 1), parts["dropped"])
        return F.array_join(F.transform(places, lambda at: F.get(parts["lines"], at)), "\n")

    # within the function of an array, the lines are a variable: the text is split once, not for every line
    without = F.get(F.transform(F.array(F.struct(every.alias("lines"), F.col("_dropped").alias("dropped"))), kept), 0)
    text = F.when(F.col("_dropped").isNull(), F.coalesce(text_col, F.lit(""))).otherwise(without)
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    return both.select(*others, text.alias(text_col), F.size(every).cast("bigint").alias("n_lines"),
                       F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"))
