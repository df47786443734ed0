"""Clusters of whole-number vectors around centroids that move in rounds, exact to the last digit.

Each vector keeps its dot products with all centroids. When centroids move, only their changed
components are multiplied again and added to the kept products; the nearest centroid follows from them,
because |x - c|^2 = |x|^2 - 2 x.c + |c|^2. Vectors never leave their partition: between rounds, only sums
of each cluster's components are exchanged. A lost partition is computed again from the vectors and the
centroids of the rounds so far.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
SCALE = 256

_STATE = "id bigint, whole binary, products binary, cluster int, distance bigint"


class Clusters(NamedTuple):
    """``members`` has the id, cluster and squared distance of each vector; ``centroids`` one row for each cluster."""

    members: DataFrame
    centroids: np.ndarray


def _width(largest: int) -> type:
    """The smallest kind of whole number that holds values up to ``largest`` and their negatives."""
    return next(kind for kind in (np.int16, np.int32, np.int64) if largest <= np.iinfo(kind).max)


def _state(ids: pa.Array, whole: np.ndarray, products: np.ndarray, centroids: np.ndarray, widths: tuple[type, type]) -> pa.RecordBatch:
    distances = (whole * whole).sum(1)[:, None] - 2 * products + (centroids * centroids).sum(1)
    nearest = distances.argmin(1)  # of equal ones, the first

    def packed(rows: np.ndarray, kind: type) -> pa.Array:
        rows = np.ascontiguousarray(rows.astype(kind))
        return pa.Array.from_buffers(pa.binary(rows.shape[1] * rows.itemsize), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())

    return pa.record_batch({"id": ids, "whole": packed(whole, widths[0]), "products": packed(products, widths[1]),
                            "cluster": pa.array(nearest.astype(np.int32)), "distance": pa.array(distances[np.arange(len(nearest)), nearest])})


def _unpacked(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1).astype(np.int64)


def _measured(centroids: np.ndarray, scale: int, widths: tuple[type, type]) -> Callable:
    """Vectors as whole numbers, with their products with all centroids."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                whole = np.floor(values * scale).astype(np.int64).reshape(len(batch), -1)
                yield _state(batch.column("id"), whole, whole @ centroids.T, centroids, widths)

    return measure


def _moved(before: np.ndarray, centroids: np.ndarray, widths: tuple[type, type]) -> Callable:
    """The kept products brought up to date by the components in which centroids changed."""
    change = centroids - before
    moves = [(k, np.flatnonzero(change[k])) for k in np.flatnonzero(change.any(1))]

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                whole = _unpacked(batch.column("whole"), widths[0], len(batch))
                products = _unpacked(batch.column("products"), widths[1], len(batch))
                for k, parts in moves:
                    products[:, k] += whole[:, parts] @ change[k, parts]
                yield _state(batch.column("id"), whole, products, centroids, widths)

    return move


def _means(state: DataFrame, centroids: np.ndarray, width: type) -> np.ndarray:
    """Rounded-down means of the clusters' vectors; a centroid without vectors stays."""
    count = len(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, centroids.shape[1] + 1), np.int64)  # the last place counts vectors
        for batch in batches:
            if len(batch):
                cluster = batch.column("cluster").to_numpy()
                order = np.argsort(cluster, kind="stable")
                found, starts = np.unique(cluster[order], return_index=True)
                sums[found, :-1] += np.add.reduceat(_unpacked(batch.column("whole"), width, len(batch))[order], starts)
                sums[:, -1] += np.bincount(cluster, minlength=count)
        yield pa.record_batch({"cluster": pa.array(np.arange(count, dtype=np.int32)), "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    parts = state.select("cluster", "whole").mapInArrow(add, "cluster int, sums array<bigint>")
    each = parts.select("cluster", F.posexplode("sums").alias("part", "total"))
    totals = each.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    sums = np.zeros((count, centroids.shape[1] + 1), object)
    for row in totals.collect():  # one number for each component of each centroid
        sums[row.cluster, row.part] = int(row.total)
    means = centroids.copy()
    for k in np.flatnonzero(sums[:, -1]):
        means[k] = [total // sums[k, -1] for total in sums[k, :-1]]
    return means


def cluster(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = DIMENSIONS,
            centroids: int = CENTROIDS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 2) -> Clusters:
    """Cluster vectors whose components x become the whole numbers floor(``scale`` * x).

    The first centroids are the vectors whose ids have the smallest SHA-256 together with ``seed``. Each
    round assigns all vectors to the nearest centroid, the first of equally near ones, and moves centroids
    to the rounded-down mean of their vectors. At last, all vectors are assigned once more.

    Vectors that are null, have another length, or hold null or non-finite components are left out, as are
    those with components so large that squared distances don't fit 64 bits (from 741,455 at 64 dimensions).
    Rows with a null or repeated id are clustered like any other. With fewer vectors than ``centroids``,
    each starts a cluster; without any, both results are empty.
    """
    limit = math.isqrt(2**61 // dimensions) - 1
    usable = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < limit / scale))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).filter(usable)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [row.vector for row in rows.orderBy(order, "vector").limit(centroids).collect()]
    at = np.floor(np.array(first, np.float64).reshape(len(first), dimensions) * scale).astype(np.int64)
    if not first:
        return Clusters(rows.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), at)
    largest = rows.agg(F.max(F.greatest(F.abs(F.array_max("vector").cast("double")), F.abs(F.array_min("vector").cast("double"))))).first()[0]
    largest = math.ceil(largest * scale) + 1
    widths = _width(largest), _width(dimensions * largest * largest)
    state = rows.mapInArrow(_measured(at, scale, widths), _STATE).persist()
    for _ in range(rounds):
        before, at = at, _means(state, at, widths[0])
        if (before == at).all():
            break
        older, state = state, state.mapInArrow(_moved(before, at, widths), _STATE).persist()
        state.count()
        older.unpersist()
    members = cut_lineage(state.select(F.col("id").alias(id_col), "cluster", "distance"))
    state.unpersist()
    return Clusters(members, at)
