"""Near-duplicate embeddings, found through an inverted multi-index.

Vectors are scaled to length one and cut in halves; each half has its own codebook, and a pair of codes
is a cell. Every vector is stored in its own cell and looks for neighbours in others, nearest first.
For every cell, a plane is known that lies between the vector and everything in the cell, and the search
ends where that plane is too far away. The plane between two neighbours' cells is nearer to one of them, and
a link counts for both as soon as one finds the other: so half of the squared radius covers all links.

How far is measured: some vectors are compared with all others, and the distances of the planes in front
of their true neighbours tell how far a search has to reach. While too few neighbours turn up to learn from,
more vectors are compared. Where the whole sample has too few, the search covers all that a link can need, and
nothing can be missed. Comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import components, local_components
from .skew import by_task, in_blocks, join_by_key, whole_groups

COSINE = 0.98
SAMPLE_ROWS = 20_000
QUERY_ROWS = 1000  # vectors compared with all others at first to measure the reach
ENOUGH_LINKS = 200  # of these to learn from
MARGIN = 4  # the searched squared distance in units of the largest that a measured neighbour needed
CELL_ROWS = 64
MOST_CODES = 4096  # in each half: enough for a billion vectors at CELL_ROWS each
BLOCK = 1024


def codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of a k-means clustering of ``points`` (rows), at most ``codes``."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(5).permutation(len(centres))[:codes]]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(axis=1)
        size = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)[None, :], 0)


def apart(centres: np.ndarray) -> np.ndarray:
    """Distances between the centres of a codebook."""
    return np.sqrt(_squares(centres, centres))


def code_bounds(points: np.ndarray, centres: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest code of each point, and a lower bound on the squared distance from the point to anything
    whose nearest code is another: that of the plane halfway between the two centres."""
    squares = _squares(points, centres)
    nearest = squares.argmin(axis=1)
    between = distances[nearest]
    gap = squares - squares[np.arange(len(points)), nearest][:, None]
    bound = np.where(between > 0, gap / np.where(between > 0, 2 * between, 1), 0)
    return nearest, np.maximum(bound, 0) ** 2


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Pairs of codes by rising sum of their bounds, up to ``reach`` (multi-sequence traversal)."""
    a, b = (np.flatnonzero(bounds <= reach)[np.argsort(bounds[bounds <= reach], kind="stable")] for bounds in (first, second))
    x, y = first[a].tolist(), second[b].tolist()
    heap = [(x[0] + y[0], 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        if bound > reach:
            return
        yield int(a[i]), int(b[j])
        if j + 1 < len(y):
            heappush(heap, (x[i] + y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heappush(heap, (x[i + 1] + y[0], i + 1, 0))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _halves(unit: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Nearest codes and bounds of each half of the vectors."""
    half = unit.shape[1] // 2
    return tuple(zip(*(code_bounds(part, book, apart(book)) for part, book in zip((unit[:, :half], unit[:, half:]), books))))


def _needed(books: tuple[np.ndarray, np.ndarray], queries: np.ndarray, labels: np.ndarray, cosine: float):
    """How many true neighbours the queries have in each batch, and the largest bound between two of them, seen
    from the one that is nearer to it."""
    length = queries.shape[1]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, bounds = _halves(queries, books)
        for batch in batches:
            batch = batch[batch["vector"].map(len).to_numpy() == length]
            step = max(1, 1_000_000 // len(queries))
            for start in range(0, len(batch), step):
                part = batch[start : start + step]
                unit = unit_rows(part["vector"])
                cosines = unit @ queries.T
                row, query = np.nonzero(cosines >= cosine)
                # a query's cosine with itself is one, up to rounding
                other = (cosines[row, query] < 1 - 1e-12) & (part["label"].to_numpy()[row] == labels[query])
                row, query = row[other], query[other]
                rows, at = np.unique(row, return_inverse=True)
                near, back = _halves(unit[rows], books)
                need = np.minimum(bounds[0][query, near[0][at]] + bounds[1][query, near[1][at]],
                                  back[0][at, own[0][query]] + back[1][at, own[1][query]])
                yield pd.DataFrame({"links": [len(row)], "need": [need.max(initial=0.0)]})

    return measure


def measured_reach(vectors: DataFrame, books: tuple[np.ndarray, np.ndarray], queries: np.ndarray, labels: np.ndarray,
                   cosine: float) -> float:
    """The squared distance up to which cells have to be searched, from the true neighbours of ``queries``.

    Often few vectors have neighbours, and those have many. So twice as many queries follow each time until
    enough links are known.
    """
    radius, links, need, start = 1 - cosine, 0, 0.0, 0
    while links < ENOUGH_LINKS and start < len(queries):
        stop = 2 * start + QUERY_ROWS
        found = vectors.select("label", "vector").mapInPandas(
            _needed(books, queries[start:stop], labels[start:stop], cosine), "links bigint, need double")
        more, largest = found.agg(F.coalesce(F.sum("links"), F.lit(0)), F.coalesce(F.max("need"), F.lit(0.0))).first()
        links, need, start = links + more, max(need, largest), stop
    return (min(radius, MARGIN * need) if links >= ENOUGH_LINKS else radius) + 1e-9


def _visits(books: tuple[np.ndarray, np.ndarray], length: int, reach: float):
    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distances = [apart(book) for book in books]
        for batch in batches:
            usual = batch["vector"].map(len).to_numpy() == length
            # vectors of another length meet only each other, in one cell for each length
            others = batch[~usual]
            if len(others):
                yield others.assign(cell=-others["vector"].map(len).astype("int64"), home=True)
            rows = batch[usual]
            for start in range(0, len(rows), 200):
                part = rows[start : start + 200]
                unit = unit_rows(part["vector"])
                half = length // 2
                near_a, bound_a = code_bounds(unit[:, :half], books[0], distances[0])
                near_b, bound_b = code_bounds(unit[:, half:], books[1], distances[1])
                cells = [[u * len(books[1]) + v for u, v in nearest_cells(x, y, reach)] for x, y in zip(bound_a, bound_b)]
                at = np.repeat(np.arange(len(part)), [len(c) for c in cells])
                cell = np.array([c for own in cells for c in own], np.int64)
                home = cell == (near_a * len(books[1]) + near_b)[at]
                yield part.iloc[at].assign(cell=cell, home=home)

    return visit


def _compare(cosine: float, books: tuple[np.ndarray, np.ndarray], reach: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches):
            for _, group in rows.groupby("task", sort=False):
                home = group["home"].to_numpy()
                if not home.any() or len(group) == 1:
                    continue
                ids, side = group["id"].to_numpy(), group["side"].to_numpy()
                unit = unit_rows(group["vector"])
                close = unit @ unit[home].T >= cosine
                close &= ids[:, None] != ids[home][None, :]
                if not group["own"].iloc[0]:
                    close &= side[:, None] != side[home][None, :]
                copies = group["copies"].to_numpy()
                links = close @ copies[home]
                a, b = np.nonzero(close)
                b = np.flatnonzero(home)[b]
                label = local_components(len(group), a, b)
                # a vector that is found here but doesn't search its visitor's cell has the link from here, too
                guests = ~home[a]
                if guests.any():
                    guest, found = a[guests], b[guests]
                    rows, at = np.unique(np.concatenate([guest, found]), return_inverse=True)
                    near, bounds = _halves(unit[rows], books)
                    of_guest, of_found = np.split(at, 2)
                    unseen = bounds[0][of_found, near[0][of_guest]] + bounds[1][of_found, near[1][of_guest]] > reach
                    np.add.at(links, found[unseen], copies[guest[unseen]])
                found = np.flatnonzero((links > 0) | (label != np.arange(len(group))))
                yield pd.DataFrame({"id": ids[found], "links": links[found], "to": ids[label[found]]})

    return compare


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    cosine: float = COSINE, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per vector: how many others of its label have a cosine of at least ``cosine``, the smallest
    id reachable over such links, and whether the vector itself has that id.

    A vector that is null, empty or zero, or has null or non-finite components, and one without a label,
    has no links. Codebooks are fitted on about ``sample_rows`` vectors (ten for each code, if that is more),
    chosen by a hash; every vector is stored and searched for. Equal vectors are one until the end, so many copies cost no more than one.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    same = ["same_a", "same_b"]
    keyed = rows.select("id", "label", "vector", F.xxhash64("label", "vector").alias("same_a"),
                        F.xxhash64(F.lit(1), "label", "vector").alias("same_b"), usable.alias("usable"))
    classes = cut_lineage(keyed.filter("usable and id is not null").groupBy(*same).agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")))
    total = classes.count()
    codes = int(np.clip(np.sqrt(total / CELL_ROWS), 2, MOST_CODES))
    share = min(1.0, max(sample_rows, 10 * codes) / max(total, 1))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "first"), F.lit(1_000_000_000)) < int(share * 1_000_000_000) + 1
    sample = classes.filter(drawn).select("label", "vector").orderBy(F.xxhash64("first")).toPandas()
    length = int(sample["vector"].map(len).mode().iloc[0]) if len(sample) else 2
    usual = sample[sample["vector"].map(len) == length] if len(sample) else sample
    points = unit_rows(usual["vector"]) if len(usual) else np.ones((1, length))
    books = codebook(points[:, : length // 2], codes), codebook(points[:, length // 2 :], codes)

    reach = measured_reach(classes, books, points[: len(usual)], usual["label"].to_numpy(), cosine)
    visits = classes.select(F.col("first").alias("id"), "label", "copies", "vector").mapInPandas(
        _visits(books, length, reach), "id bigint, label int, copies bigint, vector array<float>, cell bigint, home boolean")
    visits = cut_lineage(visits)
    crowds = visits.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    tasks = in_blocks(join_by_key(visits, crowds, ["label", "cell"]), ["label", "cell"], "members", "id", BLOCK)
    found = cut_lineage(by_task(tasks.select("task", "side", "own", "home", "id", "copies", "vector")).mapInPandas(
        _compare(cosine, books, reach), "id bigint, links bigint, to bigint"))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found, "id", "to").select("id", "component")
    reached = classes.select(*same, "copies", F.col("first").alias("id")).join(linked, "id", "left").join(joined, "id", "left").select(
        *same, "copies", F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = join_by_key(keyed.select("id", *same, "usable"), reached, same, "left")
    component = F.when(F.col("usable"), F.coalesce("component_id", "id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), F.when(F.col("usable"), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
