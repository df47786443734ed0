"""How two tokenizers cut the same texts: groups of tokens between shared boundaries, and pairs of ids.

The tokenizers are a byte-level one (A) and one of text pieces that puts a space before a text (B), so both
cover a space and the text. Wherever tokens of both end at the same byte, a group ends. Every A token of a
group is linked with every B token of it, and a pair of ids counts as many documents as hold it linked.

1. Documents meet by their full text. Each distinct text is tokenised and aligned once and counts as often
   as it occurs.
2. A part of the texts keeps a list of its distinct words, each aligned once, and its texts as places in
   that list. No token of either tokenizer spans a space that follows a character other than white space.
3. Parts add up in how many documents their pairs occur, and sum the corpus-wide counts over their texts.
4. The texts' figures are joined to all documents by digest.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import cut_lineage, work_path
from .skew import join_by_key
from .words import slices

PART_BYTES = 16_000_000

_BITS = 20  # of one id in a pair
_WORDS_AT_ONCE = 50_000
_BLANK_BEFORE_SPACE = re.compile("[\\s᠎] ")
_BETWEEN_WORDS = re.compile("(?<=[^\\s᠎])(?= )")

_FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_PACKED = ["texts", "places", "sizes", "links", "pairs", "documents"]
_PART = "part bigint, digests array<binary>, groups array<string>, " + ", ".join(f"{name} binary" for name in _PACKED)
_RESULT = "digest binary, groups string, " + ", ".join(f"{name} bigint" for name in _FIGURES)


def split_words(text: str) -> list[str]:
    """A space and the text, cut before each space that follows a character other than white space. The
    words come without their first character, which always is a space."""
    padded = " " + text
    if _BLANK_BEFORE_SPACE.search(padded):
        return [word[1:] for word in _BETWEEN_WORDS.split(padded)]
    return text.split(" ")


class TokenizerPair:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        # a byte-level piece has one character for each byte: printable bytes are themselves, others follow from 256
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(k): k for k in shown}
        byte_of |= {chr(256 + k): byte for k, byte in enumerate(b for b in range(256) if b not in byte_of.values())}
        names = [self.a.id_to_token(k) or "" for k in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(byte_of.get(c, 0) for c in name) for name in names]
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)]
        self.space = self.b.piece_to_id("▁")

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a = [e.ids for e in self.a.encode_batch_fast([" " + word for word in words], add_special_tokens=False)]
        # a lone space is one piece, though nothing is put before an empty text
        return a, [ids or [self.space] for ids in self.b.encode(words, num_threads=1)]


@cache
def _pair(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


class Words:
    """Alignments of words: ``figures`` (tokens of A and B, groups, links), whether both tokenizers gave the
    word's bytes back, groups as text, and links as pairs of ids with how often each occurs."""

    def __init__(self, tokenizers: TokenizerPair, words: list[str]):
        found = [_align(tokenizers, words[k : k + _WORDS_AT_ONCE]) for k in range(0, len(words), _WORDS_AT_ONCE)]
        figures, faithful, groups, counts, pairs, times = zip(*found, strict=True)
        self.figures, self.faithful = np.concatenate(figures), np.concatenate(faithful)
        self.groups = np.array(list(chain.from_iterable(groups)), object)
        self.bounds = np.append(0, np.cumsum(np.concatenate(counts)))
        self.pairs, self.times = np.concatenate(pairs), np.concatenate(times)


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group and how often they occur there."""
    keys, times = np.unique((group << _BITS) | ids, return_counts=True)
    return keys >> _BITS, keys & ((1 << _BITS) - 1), times


def _align(tokenizers: TokenizerPair, words: list[str]) -> tuple:
    tokens = tokenizers.encode(words)
    tables = tokenizers.bytes_a, tokenizers.bytes_b
    whole = [(" " + word).encode() for word in words]
    faithful = np.array([all(b"".join([table[k] for k in own[at]]) == text for own, table in zip(tokens, tables)) for at, text in enumerate(whole)])
    ids, ends, sizes = [], [], []
    for own, table in zip(tokens, tables):
        own = [found if good else [] for found, good in zip(own, faithful)]
        sizes.append(np.array([len(found) for found in own]))
        ids.append(np.fromiter(chain.from_iterable(own), np.int64, sizes[-1].sum()))
        ends.append(np.cumsum(np.array([len(piece) for piece in table])[ids[-1]]))
    shared = np.intersect1d(*ends, assume_unique=True)
    group = [np.searchsorted(shared, end) for end in ends]
    word_ends = np.cumsum([len(text) if good else 0 for text, good in zip(whole, faithful)])
    group_bounds = np.append(0, np.searchsorted(shared, word_ends, side="right"))

    group_a, a, times_a = _counted(group[0], ids[0])
    group_b, b, times_b = _counted(group[1], ids[1])
    partners = np.bincount(group_b, minlength=len(shared))
    repeats = partners[group_a]
    first = np.repeat((np.cumsum(partners) - partners)[group_a] - (np.cumsum(repeats) - repeats), repeats)
    other = first + np.arange(len(first))
    pairs, times = (np.repeat(a, repeats) << _BITS) | b[other], np.repeat(times_a, repeats) * times_b[other]
    pair_bounds = np.searchsorted(np.repeat(group_a, repeats), group_bounds)
    links = np.append(0, np.cumsum(times))[pair_bounds]
    figures = np.stack([*sizes, np.diff(group_bounds), np.diff(links)], axis=1)
    return figures, faithful, _written(ids, group, sizes), np.diff(pair_bounds), pairs, times


def _written(ids: list[np.ndarray], group: list[np.ndarray], sizes: list[np.ndarray]) -> list[str]:
    """For each word its groups ``;a1,a2|b1``, with the ids of A before those of B."""
    places = [np.arange(len(ids[k])) + np.searchsorted(group[1 - k], group[k], side=side) for k, side in ((0, "left"), (1, "right"))]
    texts = np.empty(len(ids[0]) + len(ids[1]), object)
    for k, opening in enumerate(";|"):
        opens = np.diff(group[k], prepend=-1) > 0
        texts[places[k]] = [(opening if new else ",") + str(own) for new, own in zip(opens.tolist(), ids[k].tolist())]
    texts, bounds = texts.tolist(), np.append(0, np.cumsum(sizes[0] + sizes[1])).tolist()
    return ["".join(texts[start:end]) for start, end in zip(bounds[:-1], bounds[1:])]


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, equal places of neighbours together."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype(np.int64).reshape(-1, 1).view(np.uint8).T).tobytes(), 3)


def _numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _documents(places: np.ndarray, bounds: np.ndarray, copies: np.ndarray, words: Words, pair_at: np.ndarray, most: int = 500_000) -> np.ndarray:
    """In how many documents each of the part's pairs occurs."""
    found = np.zeros(int(pair_at.max(initial=-1)) + 1, np.int64)
    start = 0
    while start < len(copies):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1)
        own = np.repeat(np.arange(start, stop), np.diff(bounds[start : stop + 1]))
        keys = np.unique((own << 32) | places[bounds[start] : bounds[stop]])
        word = keys & 0xFFFFFFFF
        sizes = words.bounds[word + 1] - words.bounds[word]
        each = np.arange(sizes.sum()) + np.repeat(words.bounds[word] - (np.cumsum(sizes) - sizes), sizes)
        keys = np.unique((np.repeat(keys >> 32, sizes) << 32) | pair_at[each])
        np.add.at(found, keys & 0xFFFFFFFF, copies[keys >> 32])
        start = stop
    return found


def _part(tokenizers: TokenizerPair, known: list[str], places: list[np.ndarray], copies: np.ndarray, digest_groups: bool) -> tuple[list[str], dict]:
    """Groups of the part's texts, and all that is needed to sum counts of pairs over the texts."""
    words = Words(tokenizers, known)
    at, counts = np.concatenate(places).astype(np.int64), np.array([len(own) for own in places])
    bad = np.append(0, np.cumsum(~words.faithful[at]))[np.append(0, np.cumsum(counts))]
    good = np.diff(bad) == 0  # a text that one tokenizer changes has no tokens
    at, counts = at[np.repeat(good, counts)], counts * good
    bounds = np.append(0, np.cumsum(counts))
    groups = ["".join(words.groups[at[start:end]].tolist())[1:] for start, end in zip(bounds[:-1], bounds[1:])]
    if digest_groups:
        groups = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]
    pairs, pair_at = np.unique(words.pairs, return_inverse=True)
    return groups, {
        "texts": np.column_stack([_summed(words.figures, at, bounds), counts]), "places": at, "sizes": np.diff(words.bounds),
        "links": np.column_stack([pair_at, words.times]), "pairs": pairs, "documents": _documents(at, bounds, copies, words, pair_at)}


def _summed(values: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` at ``places``, between ``bounds``."""
    sums = np.zeros((len(bounds) - 1, values.shape[1]), np.int64)
    for column in range(values.shape[1]):
        sums[:, column] = np.diff(np.append(0, np.cumsum(values[places, column]))[bounds])
    return sums


def _parts(definition: str, model: bytes, digest_groups: bool, part_bytes: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _pair(definition, model)
        base, number = TaskContext.get().partitionId() << 24, 0
        known: dict[str, int] = {}
        digests, copies, places, size = [], [], [], 0

        def part() -> pa.RecordBatch:
            groups, numbers = _part(tokenizers, list(known), places, np.array(copies, np.int64), digest_groups)
            return pa.record_batch({"part": pa.array([base + number], pa.int64()), "digests": pa.array([digests], pa.list_(pa.binary())),
                                    "groups": pa.array([groups], pa.list_(pa.string())),
                                    **{name: pa.array([_packed(numbers[name])], pa.binary()) for name in _PACKED}})

        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                for text in texts.to_pylist():
                    found = split_words(text)
                    places.append(np.fromiter((known.setdefault(word, len(known)) for word in found), np.uint32, len(found)))
                digests.extend(batch.column("digest").slice(done, len(texts)).to_pylist())
                copies.extend(batch.column("copies").slice(done, len(texts)).to_pylist())
                done += len(texts)
                size += texts.nbytes
                if size >= part_bytes:
                    yield part()
                    number += 1
                    known, digests, copies, places, size = {}, [], [], [], 0
        if digests:
            yield part()

    return pack


def _part_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, pairs, documents in zip(*(batch.column(name).to_pylist() for name in ("part", "pairs", "documents")), strict=True):
            pairs, documents = _numbers(pairs), _numbers(documents)
            yield pa.record_batch({"part": pa.array(np.full(len(pairs), part)), "at": pa.array(np.arange(len(pairs), dtype=np.int32)),
                                   "pair": pa.array(pairs), "documents": pa.array(documents)})


def _with_counts(part: pa.Table, counts: pa.Table) -> pa.Table:
    """The texts of one part, with the corpus-wide counts of their links added up."""
    row = part.to_pylist()[0]
    texts, links = _numbers(row["texts"]).reshape(-1, 5), _numbers(row["links"]).reshape(-1, 2)
    told = np.zeros((len(counts), 2), np.int64)
    told[counts.column("at").to_numpy()] = np.column_stack([counts.column("best").to_numpy(), counts.column("documents").to_numpy()])
    bounds = np.append(0, np.cumsum(_numbers(row["sizes"])))
    words = _summed(told[links[:, 0]] * links[:, 1:], np.arange(len(links)), bounds)
    sums = _summed(words, _numbers(row["places"]), np.append(0, np.cumsum(texts[:, 4])))
    figures = np.column_stack([texts[:, :4], sums])
    return pa.table({"digest": pa.array(row["digests"], pa.binary()), "groups": pa.array(row["groups"], pa.string()),
                     **{name: pa.array(np.ascontiguousarray(figures[:, k])) for k, name in enumerate(_FIGURES)}})


def align(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text",
          digest_groups: bool = False, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per document: its id, ``groups``, and the figures ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is found in the most documents of all pairs of its A id) and ``count_sum``
    (the sum of the links' counts).

    ``definition`` is the JSON of tokenizer A, ``model`` the file of B. ``groups`` lists the ids, as in
    ``a1,a2|b1;a3|b2,b3``, or is the SHA-256 of that list with ``digest_groups``, which keeps it out of the
    tables in between. Null and empty texts, and those that one of the tokenizers doesn't give back byte
    for byte, have no tokens: an empty ``groups`` and zeros. Every row is kept, also with a null or repeated id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    distinct = texts.filter("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(digest, "text", "copies")
    path = work_path(spark, "aligned")
    distinct.mapInArrow(_parts(definition, model, digest_groups, part_bytes), _PART).write.parquet(path)
    parts = spark.read.parquet(path)
    pairs = parts.select("part", "pairs", "documents").mapInArrow(_part_pairs, "part bigint, at int, pair bigint, documents bigint")
    counts = cut_lineage(pairs.groupBy("pair").agg(F.sum("documents").alias("documents")))
    a = F.shiftright("pair", _BITS).alias("a")
    most = counts.groupBy(a).agg(F.max("documents").alias("most"))
    told = counts.select("pair", "documents", a).join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).cast("bigint").alias("best"))
    back = join_by_key(pairs.drop("documents"), told, ["pair"]).select("part", "at", "documents", "best")
    found = parts.drop("pairs", "documents").groupBy("part").cogroup(back.groupBy("part")).applyInArrow(_with_counts, _RESULT)
    keyed = texts.select("id", F.when(F.col("text") != "", digest).alias("digest"))
    every = join_by_key(keyed, found, ["digest"], "left")
    return every.select(F.col("id").alias(id_col), F.coalesce("groups", F.lit("")).alias("groups"),
                        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in _FIGURES])
