"""Passages of evaluation items that occur in training text, found through FM-indexes.

Every shard of documents (one Arrow batch, cut by bytes) gets its own FM-index over word ids: a
Burrows-Wheeler transform held in a wavelet matrix, plus sampled suffix positions. The items' word
windows are searched backwards in it, all at once; each occurrence is located by stepping to the
nearest sampled suffix. Overlapping occurrences merge into removal spans.

Only stretches of words in which every neighbouring pair also stands in some window enter the
index. An occurrence lies wholly inside such a stretch, so none is lost, and ordinary prose costs
one table lookup for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import slices, word_hashes

WINDOW_WORDS = 13
BLOCK_WORDS = 2_000_000
SAMPLE_EVERY = 8


class FmIndex:
    """Counts and locates patterns in a sequence of symbols 1..n; 0 separates stretches."""

    def __init__(self, symbols: np.ndarray, sample_every: int = SAMPLE_EVERY):
        size = len(symbols)
        suffixes = _suffix_array(symbols)
        self.transform = symbols[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))]).astype(np.int64)
        # the first place of a stretch is sampled too, so no walk crosses a separator
        self.sampled = (suffixes % sample_every == 0) | (self.transform == 0)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]
        self.levels = []
        self.bits = max(1, int(symbols.max()).bit_length()) if size else 1
        current = self.transform
        for level in range(self.bits - 1, -1, -1):
            ones = (current >> level) & 1
            ranks = np.concatenate([[0], np.cumsum(ones)]).astype(np.int64)
            self.levels.append((level, ranks, size - int(ranks[-1])))
            current = np.concatenate([current[ones == 0], current[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands in the first ``end`` places of the transform."""
        start, end = np.zeros_like(end), end.copy()
        for level, ranks, zeros in self.levels:
            one = ((symbol >> level) & 1).astype(bool)
            start = np.where(one, zeros + ranks[start], start - ranks[start])
            end = np.where(one, zeros + ranks[end], end - ranks[end])
        return end - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [start, end) of equally long patterns, one in each row."""
        start = np.zeros(len(patterns), np.int64)
        end = np.full(len(patterns), len(self.transform), np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[:, column]
            known = symbol < len(self.before) - 1
            symbol = np.where(known, symbol, 0)
            start = np.where(known, self.before[symbol] + self.rank(symbol, start), 0)
            end = np.where(known, self.before[symbol] + self.rank(symbol, end), 0)
        return start, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes at ``rows``."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_rows = np.flatnonzero(~self.sampled[rows])
        while len(open_rows):
            at = rows[open_rows]
            symbol = self.transform[at]
            rows[open_rows] = self.before[symbol] + self.rank(symbol, at)
            steps[open_rows] += 1
            open_rows = open_rows[~self.sampled[rows[open_rows]]]
        return self.samples[self.sample_rank[rows]] + steps


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling; separators (0) differ by position, so no two suffixes
    stay equal beyond the end of a stretch."""
    size = len(symbols)
    separators = symbols == 0
    rank = symbols.astype(np.int64) + int(separators.sum())
    rank[separators] = np.arange(int(separators.sum()))
    length = 1
    while True:
        following = np.full(size, -1, np.int64)
        following[: size - length] = rank[length:] if length < size else 0
        key = (rank << 32) | (following + 1)
        order = np.argsort(key, kind="stable")
        step = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(size, np.int64)
        rank[order] = step
        if size == 0 or step[-1] == size - 1:
            return order
        length *= 2


@dataclass(frozen=True)
class Phrases:
    """Distinct word windows of a block of items, as ids in a sorted vocabulary of word hashes."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    windows: dict[int, np.ndarray]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def of(items: list[tuple[int, np.ndarray]], window: int) -> Phrases:
        vocabulary = np.unique(np.concatenate([words for _, words in items]))
        rows: dict[int, list[np.ndarray]] = {}
        names: dict[int, list[int]] = {}
        pairs = [np.empty(0, np.int64)]
        for item, words in items:
            ids = np.searchsorted(vocabulary, words) + 1
            length = min(window, len(ids))
            found = np.lib.stride_tricks.sliding_window_view(ids, length)
            rows.setdefault(length, []).append(found)
            names.setdefault(length, []).extend([item] * len(found))
            pairs.append(ids[:-1] * (len(vocabulary) + 1) + ids[1:])
        windows, owners = {}, {}
        for length, parts in rows.items():
            distinct, which = np.unique(np.concatenate(parts), axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            windows[length] = distinct
            owners[length] = (np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1)),
                              np.array(names[length], np.int64)[order])
        return Phrases(vocabulary, np.unique(np.concatenate(pairs)), windows, owners)

    def stretches(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols that can hold an occurrence, with separators, and each one's word position."""
        ids = np.searchsorted(self.vocabulary, words)
        ids[ids == len(self.vocabulary)] = 0
        ids = np.where(self.vocabulary[ids] == words, ids + 1, 0)
        linked = np.zeros(len(words) + 1, bool)
        linked[1:-1] = (ids[:-1] > 0) & (ids[1:] > 0)
        linked[bounds] = False
        near = np.flatnonzero(linked)
        key = ids[near - 1] * (len(self.vocabulary) + 1) + ids[near]
        at = np.minimum(np.searchsorted(self.pairs, key), max(len(self.pairs) - 1, 0))
        linked[near] = self.pairs[at] == key if len(self.pairs) else False
        starts = np.flatnonzero(~linked[:-1])
        lengths = np.diff(np.append(starts, len(words)))
        kept = (lengths >= min(self.windows)) & (ids[starts] > 0)
        starts, lengths = starts[kept], lengths[kept] + 1
        ends = np.cumsum(lengths)
        position = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
        symbols = ids[np.minimum(position, len(words) - 1)]
        symbols[ends - 1] = 0
        return symbols, position

    def occurrences(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First word and length of every occurrence of a window; and (text, item) pairs."""
        symbols, position = self.stretches(words, bounds)
        starts, lengths, texts, items = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if len(symbols):
            index = FmIndex(symbols)
            for length, patterns in self.windows.items():
                low, high = index.search(patterns)
                found = np.flatnonzero(high > low)
                pattern = np.repeat(found, (high - low)[found])
                count = (high - low)[found]
                rows = np.arange(len(pattern)) + np.repeat(low[found] - (np.cumsum(count) - count), count)
                at = position[index.locate(rows)]
                starts.append(at)
                lengths.append(np.full(len(at), length))
                text = np.searchsorted(bounds, at, side="right") - 1
                offsets, names = self.owners[length]
                seen = np.unique(text * len(patterns) + pattern)
                text, pattern = seen // len(patterns), seen % len(patterns)
                count = offsets[pattern + 1] - offsets[pattern]
                entry = np.arange(count.sum()) + np.repeat(offsets[pattern] - (np.cumsum(count) - count), count)
                texts.append(np.repeat(text, count))
                items.append(names[entry])
        return np.concatenate(starts), np.concatenate(lengths), np.concatenate(texts), np.concatenate(items)


_FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<bigint>>"


def _search(text: Column, phrases: Phrases) -> Column:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def shard(texts: pa.Array) -> pa.Array:
        words, bounds = word_hashes(texts)
        starts, lengths, owner, item = phrases.occurrences(words, bounds)
        change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + lengths, minlength=len(words) + 1)
        hit = np.cumsum(change) > 0
        edge = np.concatenate([[False], hit[:-1]])
        edge[bounds] = False
        first = np.flatnonzero(hit & ~edge)
        stop = np.concatenate([~hit[1:], [True]])
        stop[bounds[1:] - 1] = True
        last = np.flatnonzero(hit & stop) + 1
        text_of = np.searchsorted(bounds, first, side="right") - 1
        base = bounds[text_of]
        spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(last - base)], fields=list(span))
        span_bounds = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
        order = np.lexsort((item, owner))
        owner, item = owner[order], item[order]
        fresh = np.ones(len(owner), bool)
        fresh[1:] = (owner[1:] != owner[:-1]) | (item[1:] != item[:-1])
        owner, item = owner[fresh], item[fresh]
        item_bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(span_bounds), spans),
             pa.ListArray.from_arrays(pa.array(item_bounds), pa.array(item, pa.int64()))],
            names=["n_words", "spans", "items"])

    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([shard(part) for part in slices(texts)])

    return found(text)


def _blocks(items: DataFrame, id_col: str, text_col: str, window: int, block_words: int) -> Iterator[Phrases]:
    """The items' windows in blocks of about ``block_words`` words, however many items there are."""
    block, size = [], 0
    for item, text in items.select(F.col(id_col).cast("bigint"), text_col).filter(F.col(id_col).isNotNull()).toLocalIterator():
        words, _ = word_hashes(pa.array([text], pa.string()))
        if len(words):
            block.append((item, words))
            size += len(words)
        if size >= block_words:
            yield Phrases.of(block, window)
            block, size = [], 0
    if block:
        yield Phrases.of(block, window)


def find_overlaps(text: Column, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> Column:
    """For each text: its number of words, merged spans of words that repeat an item, and the items.

    A window is ``window`` consecutive words of an item; a shorter item is one window, one without
    words has none. Spans are [start, end) word positions in order. Items are read in blocks of
    bounded size, and each block is searched in all texts. A null text has no words; items without
    an id are left out; repeated items are reported once.
    """
    parts = [_search(text, phrases) for phrases in _blocks(items, id_col, text_col, window, block_words)]
    if not parts:
        nothing = word_count(text)
        return F.struct(nothing.alias("n_words"),
                        F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("spans"),
                        F.expr("cast(array() as array<bigint>)").alias("items"))
    if len(parts) == 1:
        return parts[0]
    both = F.array(*parts)
    return F.struct(
        F.element_at(both, 1)["n_words"].alias("n_words"),
        merge_spans(F.flatten(F.transform(both, lambda part: part["spans"]))).alias("spans"),
        F.array_distinct(F.flatten(F.transform(both, lambda part: part["items"]))).alias("items"))


def word_count(text: Column) -> Column:
    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.diff(word_hashes(part)[1]) for part in slices(texts)] or [np.empty(0, np.int64)]))

    return counted(text)


def merge_spans(spans: Column) -> Column:
    """Overlapping or touching [start, end) spans joined, in order."""
    def add(merged: Column, span: Column) -> Column:
        last = F.element_at(merged, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = (F.size(merged) == 0) | (F.try_element_at(merged, F.lit(-1))["end"] < span["start"])
        return F.when(apart, F.concat(merged, F.array(span))).otherwise(
            F.concat(F.slice(merged, 1, F.greatest(F.size(merged) - 1, F.lit(0))), F.array(joined)))

    return F.aggregate(F.array_sort(spans), F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"), add)


def span_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])


def is_contaminated(found: Column) -> Column:
    """Whether at least a twentieth of a text's words repeat evaluation items."""
    hit = span_words(found["spans"])
    return (hit > 0) & (hit * 20 >= found["n_words"])
