"""Byte-pair encoding of whole texts through a table of distinct words, and decoding.

For tokenizers whose words are encoded independently of each other, a word needs to be encoded only
once, however often the corpus repeats it:

1. Texts are normalised and split into words. Each part of the corpus keeps its own list of distinct
   words and, for every text, the positions in that list: two bytes or so for each word.
2. The distinct words of all parts meet in one table, and each is encoded once.
3. Ids are joined back to the lists, and the lists to the positions.

Decoding looks every id up in the table of pieces, which is as long as the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import work_path
from .words import slices

PART_BYTES = 32_000_000

# Letters, digits and cases that every Unicode version of the last years agrees on; a text with other
# characters is split by the tokenizer's own, slower code.
_UNSURE = regex.compile(r"[^\u0000-\u052F\u1E00-\u2070\u20A0-\u20BF\u3040-\u3096\u30A0-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3]")


class WordSplitter:
    """Splits texts as the tokenizer described by ``definition`` (its JSON) does."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        steps = described["normalizer"]["normalizers"]
        known = [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        split = described["pre_tokenizer"]["pretokenizers"][0]
        if not known or described["decoder"] or split["type"] != "Split" or not split["invert"]:
            raise ValueError("only tokenizers with lower-cased, independently encoded words are supported")
        self.word = regex.compile(split["pattern"]["Regex"])
        marks = [t["content"] for t in described["added_tokens"]]
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.definition = definition

    def plain(self, text: str) -> list[str]:
        if _UNSURE.search(text):
            tokenizer = _tokenizer(self.definition)
            text = tokenizer.normalizer.normalize_str(text)
            return [text[start:end] for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        # one character at a time, a capital sigma is never a final one
        return self.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def __call__(self, text: str) -> list[str]:
        if self.marks is None or "<" not in text:
            return self.plain(text)
        parts = self.marks.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.plain(part))]


@cache
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _held(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, equal places of neighbours together."""
    if not len(numbers):
        return b""
    return zstandard.compress(np.ascontiguousarray(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T).tobytes(), 3)


def _numbers(held: bytes) -> np.ndarray:
    if not held:
        return np.empty(0, np.int64)
    raw = np.frombuffer(zstandard.decompress(held), np.uint8)
    return np.ascontiguousarray(raw.reshape(4, -1).T).view(np.uint32).ravel().astype(np.int64)


def _packed(definition: str, part_bytes: int):
    """For each part of a partition, its distinct words, and its texts as places in that list."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = WordSplitter(definition)
        base, number = TaskContext.get().partitionId() << 24, 0
        words: dict[str, int] = {}
        ids, counts, places, size = [], [], [], 0

        def part() -> pa.RecordBatch:
            return pa.record_batch({
                "part": pa.array([base + number], pa.int64()),
                "words": pa.array([zstandard.compress("\n".join(words).encode(), 3)], pa.binary()),
                "ids": pa.array([ids], pa.list_(pa.int64())), "counts": pa.array([counts], pa.list_(pa.int32())),
                "places": pa.array([_held(np.concatenate(places))], pa.binary())})

        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                for text in texts.to_pylist():
                    found = split(text) if text else []
                    places.append(np.fromiter((words.setdefault(w, len(words)) for w in found), np.uint32, len(found)))
                    counts.append(len(found))
                ids.extend(batch.column("id").slice(done, len(texts)).to_pylist())
                done += len(texts)
                size += texts.nbytes
                if size >= part_bytes:
                    yield part()
                    number += 1
                    words, ids, counts, places, size = {}, [], [], [], 0
        if ids:
            yield part()

    return pack


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, held in zip(batch.column("part").to_pylist(), batch.column("words").to_pylist(), strict=True):
            words = zstandard.decompress(held).decode().split("\n")
            if words != [""]:
                yield pa.record_batch({"part": pa.array(np.full(len(words), part)), "word": pa.array(words),
                                       "at": pa.array(np.arange(len(words), dtype=np.int32))})


def _encoded(definition: str, most: int = 300_000):
    """Token ids of words, each distinct one encoded once; a task gets all rows of a word."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        known: dict[str, list[int]] = {}
        parts, places, found = [], [], []

        def lists() -> pa.RecordBatch:
            owner, place = np.concatenate(parts), np.concatenate(places)
            sizes = np.array([len(t) for t in found], np.int64)
            flat = np.array([k for t in found for k in t], np.int64)
            order = np.lexsort((place, owner))
            own = sizes[order]
            each = np.arange(own.sum()) + np.repeat((np.cumsum(sizes) - sizes)[order] - (np.cumsum(own) - own), own)
            flat, owner, place = flat[each], owner[order], place[order]
            names, first = np.unique(owner, return_index=True)
            last = np.append(first[1:], len(owner))
            ends = np.append(0, np.cumsum(own))
            return pa.record_batch({
                "part": pa.array(names), "at": pa.array([_held(place[a:b]) for a, b in zip(first, last)], pa.binary()),
                "sizes": pa.array([_held(own[a:b]) for a, b in zip(first, last)], pa.binary()),
                "tokens": pa.array([_held(flat[ends[a] : ends[b]]) for a, b in zip(first, last)], pa.binary())})

        for batch in batches:
            words = batch.column("word").to_pylist()
            new = list(dict.fromkeys(w for w in words if w not in known))
            known.update(zip(new, (e.ids for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
            found.extend(known[w] for w in words)
            parts.append(batch.column("part").to_numpy())
            places.append(batch.column("at").to_numpy())
            if len(found) >= most:
                yield lists()
                parts, places, found = [], [], []
        if found:
            yield lists()

    return encode


def _dealt_by(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` written once to the shared folder in buckets of ``column``, so that a join on it moves only
    the other side."""
    spark = rows.sparkSession
    path = work_path(spark, "parts")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, column).option("path", path).saveAsTable(name, format="parquet")
    dealt = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name goes, the files under ``path`` stay
    return dealt


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
           part_bytes: int = PART_BYTES) -> DataFrame:
    """Parts of the corpus, each with the ids of its texts, their words as places in the part's list of
    distinct words, and the token ids of that list. ``token_ids`` and ``digests`` turn them into texts.

    A null or empty text has no words. Every row is kept, also with a null or repeated id.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    parts = _dealt_by(texts.mapInArrow(
        _packed(definition, part_bytes), "part bigint, words binary, ids array<bigint>, counts array<int>, places binary"), "part")
    words = parts.select("part", "words").mapInArrow(_unpacked, "part bigint, word string, at int")
    table = words.repartition("word").mapInArrow(_encoded(definition), "part bigint, at binary, sizes binary, tokens binary")
    lists = table.groupBy("part").agg(F.collect_list(F.struct("at", "sizes", "tokens")).alias("lists"))
    return parts.drop("words").join(lists, "part", "left")


def _part_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of every part: text ids, their bounds in the places, places, and bounds and token ids of its words."""
    for batch in batches:
        for k in range(len(batch)):
            part = batch.slice(k, 1).to_pylist()[0]
            lists = part["lists"] or []
            at, sizes, tokens = (np.concatenate([np.empty(0, np.int64), *[_numbers(x[name]) for x in lists]])
                                 for name in ("at", "sizes", "tokens"))
            order = np.argsort(at)
            own = sizes[order]
            each = np.arange(own.sum()) + np.repeat((np.cumsum(sizes) - sizes)[order] - (np.cumsum(own) - own), own)
            bounds = np.append(0, np.cumsum(part["counts"], dtype=np.int64))
            yield part["ids"], bounds, _numbers(part["places"]), np.append(0, np.cumsum(own)), tokens[each]


def pieces(definition: str) -> list[str]:
    """Text of every token id."""
    tokenizer = _tokenizer(definition)
    return [tokenizer.id_to_token(k) for k in range(tokenizer.get_vocab_size(with_added_tokens=True))]


def digests(encoded: DataFrame, definition: str, id_col: str = "doc_id") -> DataFrame:
    """Per text: number of tokens, and SHA-256 of its token ids and of the decoded text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = pieces(definition)
        for ids, bounds, places, ends, tokens in _part_rows(batches):
            sizes = np.diff(ends)
            sums = np.append(0, np.cumsum(sizes[places]))
            hashes = []
            for texts in (list(map(str, range(len(by_id)))), by_id):
                each = [texts[k] for k in tokens.tolist()]
                words = np.array([" ".join(each[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], object)
                hashes.append([hashlib.sha256(" ".join(words[places[a:b]].tolist()).encode()).hexdigest() if b > a
                               else hashlib.sha256(b"").hexdigest() for a, b in zip(bounds[:-1], bounds[1:])])
            yield pa.record_batch({"id": pa.array(ids, pa.int64()), "n": pa.array(np.diff(sums[bounds])),
                                   "ids": pa.array(hashes[0]), "text": pa.array(hashes[1])})

    found = encoded.mapInArrow(digest, "id bigint, n bigint, ids string, text string")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_tokens"), F.col("ids").alias("ids_sha256"),
                        F.col("text").alias("decoded_sha256"))


def token_ids(encoded: DataFrame, id_col: str = "doc_id", batch_words: int = 1_000_000) -> DataFrame:
    """Per text: its id and ``tokens``, the array of token ids."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bounds, places, ends, tokens in _part_rows(batches):
            start = 0
            while start < len(ids):
                stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + batch_words, side="right")) - 1)
                at = places[bounds[start] : bounds[stop]]
                own = np.diff(ends)[at]
                sums = np.append(0, np.cumsum(own))
                each = np.arange(sums[-1]) + np.repeat(ends[at] - sums[:-1], own)
                offsets = sums[bounds[start : stop + 1] - bounds[start]]
                yield pa.record_batch({"id": pa.array(ids[start:stop], pa.int64()), "tokens": pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(tokens[each], pa.int32()))})
                start = stop

    return encoded.mapInArrow(unpack, "id bigint, tokens array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, definition: str, tokens_col: str = "tokens", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with the decoded text of each array of token ids; null stays null."""
    by_id = pieces(definition)

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([None if ids is None else " ".join([by_id[k] for k in ids]) for ids in rows.to_pylist()], pa.string())

    return tokens.withColumn(text_col, decoded(tokens_col))


def read_definition(path: str) -> str:
    """The tokenizer's JSON, read once where the job is set up; tasks get its text."""
    with open(path, encoding="utf-8") as file:
        return file.read()
