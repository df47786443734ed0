"""Near-copies of documents: pairs whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

1. Every text is reduced to MinHash values once. Texts with the same words are one class from then
   on, so a text copied a million times costs no more than one.
2. Classes that share a band of MinHash values are candidates. Their values are compared a few at a
   time; a pair is dropped as soon as the posterior probability that its similarity reaches the
   threshold falls below ``TOLERANCE``. Only the connected groups of surviving pairs leave a task,
   never the pairs.
3. Inside each group, every two classes are compared exactly on their n-gram sets. A task gets two
   blocks of a group, so a large group is shared by many tasks, and returns a number of links and
   one connection for each class.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import components, local_components
from .skew import by_task, in_blocks, join_by_key, pairs, whole_groups
from .words import mixed, shingle_hashes, slices, word_hashes

WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-4
HASHES = 64
ROWS = 4
STEP = 8
BLOCK = 512

_FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """For 8, 16, ... compared MinHash values, how many must agree for a pair to stay.

    With a uniform prior, the posterior probability of a similarity over t after m of n agreed is
    that of at most m successes in n + 1 trials of chance t.
    """
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        reached, m = 0.0, -1
        while reached < tolerance:
            m += 1
            reached += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return np.array(least)


def sketch(text: Column, words: int = WORDS) -> Column:
    """Number of n-grams, two hashes of the word sequence, and MinHash values of the n-gram set."""

    def part(texts: pa.Array) -> pa.Array:
        hashes, bounds = shingle_hashes(*word_hashes(texts), words)
        size = np.diff(bounds)
        filled = np.flatnonzero(size > 0)
        mins = np.zeros((len(size), HASHES), np.uint32)
        same = np.zeros((2, len(size)), np.uint64)
        if len(hashes):
            starts = bounds[filled]
            for k, factor in enumerate(_FACTORS):
                mins[filled, k] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), starts)
            position = (np.arange(len(hashes)) - np.repeat(bounds[:-1], size)).astype(np.uint64)
            for k, factor in enumerate(_FACTORS[:2]):
                same[k, filled] = np.add.reduceat(mixed(hashes + position * factor), starts)
        return pa.StructArray.from_arrays(
            [pa.array(size), pa.array(same[0].view(np.int64)), pa.array(same[1].view(np.int64)),
             pa.array([row.tobytes() for row in mins], pa.binary())],
            names=["size", "same_a", "same_b", "mins"])

    @F.arrow_udf("struct<size:bigint,same_a:bigint,same_b:bigint,mins:binary>")
    def sketched(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([part(x) for x in slices(texts)])

    return sketched(text)


def _surviving(threshold: float):
    least = least_matches(threshold)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches):
            mins = np.frombuffer(b"".join(rows["mins"]), np.uint32).reshape(len(rows), -1)
            side, own, ids = rows["side"].to_numpy(), rows["own"].to_numpy(), rows["id"].to_numpy()
            kept_a, kept_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for a, b in pairs(rows["task"].to_numpy()):
                open_pairs = own[a] | (side[a] != side[b])
                a, b = a[open_pairs], b[open_pairs]
                agreed = np.zeros(len(a), np.int64)
                for step, needed in enumerate(least):
                    part = slice(step * STEP, (step + 1) * STEP)
                    agreed += (mins[a, part] == mins[b, part]).sum(axis=1)
                    stay = agreed >= needed
                    a, b, agreed = a[stay], b[stay], agreed[stay]
                kept_a.append(a)
                kept_b.append(b)
            label = local_components(len(rows), np.concatenate(kept_a), np.concatenate(kept_b))
            linked = np.flatnonzero(label != np.arange(len(rows)))
            yield pd.DataFrame({"a": ids[label[linked]], "b": ids[linked]})

    return compare


def _exact(words: int, threshold: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches):
            for _, group in rows.groupby("task", sort=False):
                group = group.drop_duplicates("id")  # a repeated row already counts as a copy
                ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
                side, own = group["side"].to_numpy(), bool(group["own"].iloc[0])
                grams, owners = [], []
                done = 0
                for part in slices(pa.array(group["text"], pa.string())):
                    found, bounds = shingle_hashes(*word_hashes(part), words)
                    grams.append(found)
                    owners.append(done + np.repeat(np.arange(len(part)), np.diff(bounds)))
                    done += len(part)
                shared = shared_counts(np.concatenate(grams), np.concatenate(owners), len(ids))
                size = np.diag(shared)
                close = shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-6
                np.fill_diagonal(close, False)
                if not own:
                    close &= side[:, None] != side[None, :]
                label = local_components(len(ids), *np.nonzero(np.triu(close)))
                yield pd.DataFrame({"id": ids, "links": close @ copies, "to": ids[label]})

    return compare


def shared_counts(grams: np.ndarray, owners: np.ndarray, size: int, width: int = 4096) -> np.ndarray:
    """How many distinct n-grams every two of ``size`` texts share; on the diagonal, how many each has."""
    order = np.lexsort((owners, grams))
    grams, owners = grams[order], owners[order]
    fresh = np.append(True, (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1]))[: len(grams)]
    grams, owners = grams[fresh], owners[fresh]
    column = np.cumsum(np.append(0, grams[1:] != grams[:-1]))[: len(grams)]
    total = np.zeros((size, size))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        present = np.zeros((size, width), np.float32)
        present[owners[low:high], column[low:high] - start] = 1
        total += present @ present.T
    return total


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its group of near-copies and how many documents it is similar to.

    Columns: the id; ``group_id``, the smallest id that can be reached over similar pairs, itself
    included; ``n_links``, the number of other documents whose similarity reaches ``threshold``;
    ``copy_of``, the smallest id with exactly the same words. A text with fewer than ``words`` words
    has one n-gram of all its words. Null texts and texts without words are similar to nothing.
    Rows without an id are left out. A repeated row counts as one more document; rows that share an id are
    taken to have the same text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    sketches = cut_lineage(texts.select("id", sketch(F.col("text"), words).alias("s")).select("id", "s.*"))
    same = ["same_a", "same_b"]
    classes = cut_lineage(sketches.filter("size > 0").groupBy(*same).agg(
        F.min("id").alias("copy_of"), F.count(F.lit(1)).alias("copies"), F.first("mins").alias("mins")))

    width = ROWS * 4
    bands = classes.select(F.col("copy_of").alias("id"), F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(HASHES // ROWS - 1)),
        lambda band: F.xxhash64(band, F.substring("mins", band * width + 1, F.lit(width))))).alias("band", "key"))
    crowds = bands.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    crowded = join_by_key(bands.select("id", "key"), crowds, ["key"])
    candidates = in_blocks(crowded, ["key"], "members", "id", BLOCK).join(
        classes.select(F.col("copy_of").alias("id"), "mins"), "id")
    links = by_task(candidates.select("task", "side", "own", "id", "mins")).mapInPandas(
        _surviving(threshold), "a bigint, b bigint")

    groups = components(links)
    members = groups.join(classes.select(F.col("copy_of").alias("id"), "copies"), "id").join(texts, "id")
    tasks = in_blocks(members, ["component"], "members", "id", BLOCK)
    exact = cut_lineage(by_task(tasks.select("task", "side", "own", "id", "copies", "text")).mapInPandas(
        _exact(words, threshold), "id bigint, links bigint, to bigint"))
    linked = exact.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(exact, "id", "to").select("id", F.col("component").alias("group_id"))
    reached = classes.join(linked.join(joined, "id", "left").withColumnRenamed("id", "copy_of"), "copy_of", "left").select(
        *same, "copy_of", "copies", F.coalesce("group_id", "copy_of").alias("group_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = join_by_key(sketches.select("id", *same), reached, same, "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("group_id", "id").alias("group_id"),
                      F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("copy_of", "id").alias("copy_of"))
