"""Joins and pairwise work that stay spread out when one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def join_by_key(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row for each key.

    The groups are written first. Both sides of the join then come straight from a shuffle, and only so
    can adaptive execution split the partition of a key that very many rows have.
    """
    return rows.join(cut_lineage(groups), keys, how)


def in_blocks(rows: DataFrame, group: list[str], count: str, member: str, size: int) -> DataFrame:
    """Rows of each group dealt to tasks so that every two of its members meet in exactly one.

    A group of ``count`` members is cut into blocks of about ``size``; a task gets two blocks. Adds
    ``task`` (its id), ``side`` (the member's block) and ``own`` (whether members of one block are
    to be compared there).
    """
    blocks = F.ceil(F.col(count) / size).cast("int")
    dealt = rows.withColumn("side", F.pmod(F.xxhash64(F.lit("block"), member), blocks).cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    low, high = F.least("side", "_other"), F.greatest("side", "_other")
    return dealt.withColumn("task", F.xxhash64(*group, low, high)).withColumn("own", low == high).drop("_other")


def by_task(blocks: DataFrame, column: str = "task") -> DataFrame:
    """Rows of a task next to each other in one partition, for ``whole_groups``."""
    return blocks.repartition(column).sortWithinPartitions(column)


def whole_groups(batches: Iterator[pd.DataFrame], column: str = "task") -> Iterator[pd.DataFrame]:
    """Batches of sorted rows cut anew so that no group is split."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        key = batch[column].to_numpy()
        if kept and kept[-1][column].iloc[-1] != key[0]:
            yield pd.concat(kept, ignore_index=True)
            kept = []
        others = np.flatnonzero(key != key[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut:
            yield pd.concat([*kept, batch[:cut]], ignore_index=True)
            kept = []
        kept.append(batch[cut:])
    if kept:
        yield pd.concat(kept, ignore_index=True)


def pairs(groups: np.ndarray, most: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs a < b of equal neighbours in sorted ``groups``, about ``most`` at a time."""
    counts = _group_ends(groups) - np.arange(len(groups)) - 1
    total = np.concatenate([[0], np.cumsum(counts)])
    start = 0
    while start < len(groups):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + most, side="right")) - 1)
        own = counts[start:stop]
        first = np.repeat(np.arange(start, stop), own)
        yield first, first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(own) - own, own)
        start = stop


def _group_ends(groups: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(groups[1:] != groups[:-1]) + 1
    ends = np.append(edges, len(groups))
    return np.repeat(ends, np.diff(np.concatenate([[0], ends])))
