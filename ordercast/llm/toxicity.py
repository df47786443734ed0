"""Toxicity of whole texts by logistic regression over hashed word n-grams and skip-grams.

Every word also counts by its first ``STEM_BYTES`` bytes, so that inflected forms support each other.

The model is fitted with FTRL-proximal: every coordinate has its own learning rate, and the L1 term
keeps most weights at exactly zero. Training runs in a few tasks on a bounded sample of labelled
rows; their weights are averaged. The result is at most ``2 ** BITS`` numbers, so it is small enough
to travel with the scoring function whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import mixed, slices, word_hashes

BITS = 20
STEM_BYTES = 4


@dataclass(frozen=True)
class FtrlSettings:
    """``max_rows`` bounds the labelled rows that the model is fitted on, whatever their number;
    they are chosen by a hash of the id. ``learners`` tasks train side by side on equal parts."""

    max_rows: int = 16_000
    learners: int = 4
    passes: int = 4
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 1.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every word, stem, word pair and pair with one word between; and the text each is from."""
    words, bounds = word_hashes(texts)
    stems, _ = word_hashes(texts, STEM_BYTES)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found, owners = [words, mixed(stems + np.uint64(0x632BE59B))], [owner, owner]
    for gap, salt in ((1, 0x51ED270B), (2, 0x2545F491)):
        if len(words) > gap:
            same = owner[gap:] == owner[:-gap]
            pairs = mixed(words[:-gap] * np.uint64(3) + words[gap:] + np.uint64(salt))
            found.append(pairs[same])
            owners.append(owner[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def _distinct(feature: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.sort((owner.astype(np.int64) << BITS) | feature)
    both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
    return both & ((1 << BITS) - 1), both >> BITS


def _probability(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def train(examples: list[tuple[np.ndarray, int]], settings: FtrlSettings) -> np.ndarray:
    """Weights of all features (the bias last) after some passes over (features, label) pairs."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(7)
    for _ in range(settings.passes):
        for k in order.permutation(len(examples)):
            at, label = examples[k]
            w = weights(at)
            gradient = _probability(w.sum()) - label
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / settings.alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    return weights(slice(None))


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        settings: FtrlSettings = FtrlSettings()) -> np.ndarray:
    """Feature weights (the bias last) from labelled texts.

    Rows without a label are left out. At most about ``settings.max_rows`` rows take part; without
    any, every weight is zero and every score 0.5.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(label_col).cast("int").alias("label")).filter("label is not null")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples: list[tuple[np.ndarray, int]] = []
        for batch in batches:
            labels = iter(batch.column("label").to_pylist())
            for part in slices(batch.column("text")):
                feature, owner = _distinct(*features(part))
                cuts = np.searchsorted(owner, np.arange(1, len(part)))
                for own in np.split(feature, cuts):
                    examples.append((np.append(own, 1 << BITS).astype(np.int32), next(labels)))
        if examples:
            weights = train(examples, settings)
            at = np.flatnonzero(weights)
            yield pa.record_batch({"feature": pa.array(at, pa.int32()), "weight": pa.array(weights[at])})
            yield pa.record_batch({"feature": pa.array([-1], pa.int32()), "weight": pa.array([1.0])})

    learned = (
        rows.repartition(settings.learners, F.xxhash64("id", "text"))
        .mapInArrow(learn, "feature int, weight double")
        .groupBy("feature").agg(F.sum("weight").alias("weight"))
        .toPandas()  # at most 2 ** BITS + 2 rows
    )
    total = np.zeros((1 << BITS) + 2)
    total[learned["feature"].to_numpy()] = learned["weight"].to_numpy()
    return (total[:-1] / max(total[-1], 1)).astype(np.float32)


def sample_labels(labels: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` rows, chosen by a hash of the id alone."""
    share = min(1.0, max_rows / max(labels.count(), 1))
    return labels.filter(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) < int(share * 1_000_000))


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability, 0 to 1, that ``text`` is toxic. A null, empty or wordless text gets the share
    that the bias alone gives."""
    at = np.flatnonzero(weights).astype(np.int32)
    values = weights[at]

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        table = np.zeros((1 << BITS) + 1, np.float32)
        table[at] = values
        out = []
        for part in slices(texts):
            feature, owner = features(part)
            used = table[feature] != 0
            feature, owner = _distinct(feature[used], owner[used])
            margin = np.bincount(owner, table[feature], minlength=len(part)) + table[-1]
            out.append(_probability(margin))
        return pa.array(np.concatenate(out) if out else np.empty(0), pa.float64())

    return scored(text)
