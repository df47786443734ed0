"""Exact deduplication against a plain-Python version on small made-up tables."""

import hashlib
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from ordercast.llm import exact_duplicates, jobs

SCHEMA = "doc_id bigint, text string, digest string, keep_id string, group_size string, content string"  # names used inside


def table_of(spark, rows):
    return spark.createDataFrame([(k, t, "x", "x", "x", "x") for k, t in rows], SCHEMA)


def expected(rows):
    groups = {}
    for k, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", " ", text or ""), []).append(k)
    out = []
    for text, ids in groups.items():
        least = min((k for k in ids if k is not None), default=None)
        out += [(k, least, len(ids), k == least, hashlib.sha256(text.encode()).hexdigest()) for k in ids]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    texts = ["a b", "a  b", "a\t\r\nb", " a b", "a b ", "A b", "a b", "a b", None, "", " ", "\n\n", "é " * 50_000, "é\n" * 50_000, "a\x1cb"]
    found = [(100 - k, t) for k, t in enumerate(texts)]
    found += [(1000 + k, "common  text" if k % 2 else "common text") for k in range(400)]  # most of all rows
    return found + [(7, "twice"), (7, "twice"), (8, "twice"), (None, "twice"), (None, "no id"), (None, "no id")]


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, lambda text: F.char_length(text) % 3])
def test_equal_texts_meet_whatever_the_digest(spark, rows, digest):
    found = exact_duplicates.exact_duplicates(table_of(spark, rows).repartition(7), digest=digest)
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()], key=str) == [r[:4] for r in expected(rows)]


def test_text_without_changes_can_be_compared(spark):
    found = exact_duplicates.exact_duplicates(table_of(spark, [(1, "a b"), (2, "a  b"), (3, "a b")]), normalise=lambda text: text).collect()
    assert {r.doc_id: r.keep_id for r in found} == {1: 1, 2: 2, 3: 1}


def test_job_returns_every_document(spark, rows, scratch):
    table_of(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    found = jobs.exact_copies(spark, scratch)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted([tuple(r) for r in found.collect()], key=str) == expected(rows)


def test_empty_table(spark):
    assert exact_duplicates.exact_duplicates(table_of(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_job_agrees_with_sql(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    assert sorted(map(tuple, jobs.exact_copies(spark, root).collect())) == sorted(con.execute(exact_duplicates.EXACT_COPIES_SQL).fetchall())
