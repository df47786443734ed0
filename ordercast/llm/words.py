"""Words of whole Arrow text batches as 64-bit hashes, computed on the UTF-8 bytes.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII letters count as lower
case. Everything else separates words. Nothing here loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the input spread over all bits of the output (a bijection on 64 bits)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    for upper in range(ord("A"), ord("Z") + 1):
        values[upper] = values[upper + 32]
    for code in range(128):
        if not chr(code).isalnum():
            values[code] = 0
    return values


_VALUES = _byte_values()


def _power_table(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = known = np.cumprod(table, dtype=np.uint64)
    return known[:size]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in order, cut into arrays of at most ``limit`` bytes (or one longer text)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array, stem_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's bounds in them (one more entry than texts).

    With ``stem_bytes``, only so many first bytes of a word count. A null text has no words. Memory
    is about 40 bytes for each byte of the batch; ``slices`` cuts a larger one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    offsets = offsets - first
    values = _VALUES[np.frombuffer(raw, np.uint8)[first:last]]
    inside = values != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < last - first]
    opens[heads] = inside[heads]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    tails = heads[heads > 0] - 1
    closes[tails] = inside[tails]
    ends = np.flatnonzero(closes) + 1
    if stem_bytes:
        ends = np.minimum(ends, starts + stem_bytes)
    values *= _power_table(_BASE, len(values))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(values))[starts]
    return mixed(hashes), np.searchsorted(starts, offsets).astype(np.int64)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one text, and each text's bounds in them.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(words) >= size:
        combined = words[: len(words) - size + 1].copy()
        for k in range(1, size):
            combined = combined * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    else:
        combined = np.empty(0, np.uint64)
    per_text = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(per_text)]).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), per_text)
    position = np.arange(out_bounds[-1]) - out_bounds[owner] + bounds[owner]
    full = counts[owner] >= size
    out = np.empty(out_bounds[-1], np.uint64)
    out[full] = combined[position[full]]
    for text in short:
        value = np.uint64(counts[text])
        for word in words[bounds[text] : bounds[text + 1]]:
            value = np.uint64((int(value) * _BASE + int(word)) % 2**64)
        out[out_bounds[text]] = value
    return mixed(out), out_bounds
