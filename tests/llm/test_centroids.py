"""Clusters around centroids against a plain-Python version on small made-up vectors."""

import hashlib
import math

import numpy as np

from ordercast.llm import centroids, jobs

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, id string, distance string"  # names used inside


def expected(rows, count=40, rounds=5):
    kept = [(k, [math.floor(256 * float(np.float32(x))) for x in v]) for k, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) and abs(x) < 7e5 for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    middle = [v for _, v in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, own in groups.items():
            middle[k] = [sum(part) // len(own) for part in zip(*own)]
    return {k: nearest(v)[::-1] for k, v in kept}, middle


def made_up(count, scale=0.1):
    draw = np.random.default_rng(5)
    around = draw.normal(scale=scale, size=(12, 64))
    rows = [(k, (around[k % 12] + draw.normal(scale=scale / 3, size=64)).astype(np.float32).tolist()) for k in range(count)]
    return rows


def table_of(spark, rows):
    return spark.createDataFrame([(k, v, "x", "x", "x") for k, v in rows], SCHEMA)


def test_clusters_equal_the_plain_version(spark, scratch):
    rows = made_up(500)
    rows += [(600 + k, rows[0][1]) for k in range(150)]  # copies, and with them empty clusters and ties
    rows += [(900, None), (901, []), (902, [0.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64),
             (905, [None] + [0.0] * 63), (906, [0.0] * 64), (907, [1e30] * 64)]
    members, middle = expected(rows)
    found = centroids.cluster(table_of(spark, rows).repartition(5))
    assert found.centroids.tolist() == middle
    assert {r.vec_id: (r.cluster, r.distance) for r in found.members.collect()} == members

    table_of(spark, rows).write.parquet(f"{scratch}/embeddings.parquet")
    job = {r.vec_id: r for r in jobs.vector_clusters(spark, scratch).collect()}
    total = sum(d for _, d in members.values())
    for k, (number, distance) in members.items():
        assert (job[k].cluster, job[k].distance, job[k].inertia) == (number, distance, total)
        assert job[k].cluster_inertia == sum(d for c, d in members.values() if c == number)
        assert job[k].centroid_sha256 == hashlib.sha256(",".join(map(str, middle[number])).encode()).hexdigest()


def test_large_components_stay_exact(spark):
    rows = made_up(60, scale=30_000)
    members, middle = expected(rows, 7, 3)
    found = centroids.cluster(table_of(spark, rows), centroids=7, rounds=3)
    assert found.centroids.tolist() == middle
    assert {r.vec_id: (r.cluster, r.distance) for r in found.members.collect()} == members


def test_few_rows(spark, scratch):
    found = centroids.cluster(table_of(spark, [(None, [0.5] * 64), (3, [0.25] * 64), (3, [0.25] * 64)]))
    assert sorted(r.distance for r in found.members.collect()) == [0, 0, 0] and len(found.centroids) == 3
    table_of(spark, []).write.parquet(f"{scratch}/embeddings.parquet")
    assert jobs.vector_clusters(spark, scratch).count() == 0
