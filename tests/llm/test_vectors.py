"""Clusters and hard negatives of small invented vectors against plain Python."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from warmspell.llm import hard_negatives as mining
from warmspell.llm.hard_negatives import hard_negatives
from warmspell.llm.plane_clusters import bit_planes, cluster_vectors, components, products
from warmspell.llm.queries import embedding_clusters

# Extra columns bear names that the operations use for columns of their own.
SCHEMA = "vec_id long, embedding array<float>, label int, id long, vector string, planes string, limits string, block string, centroid string"


def invented_vectors(n: int = 400, seed: int = 3) -> list[tuple]:
    """Made-up vectors around a few centres: repeats, NULLs, infinite, large, short and empty ones."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 0.3) for _ in range(64)] for _ in range(6)]
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [nan] * 64, 1), (3, [0.5] * 63 + [inf], 2), (4, [None] + [0.1] * 63, 2), (5, [0.25] * 63, 1), (6, [], 1),
            (7, [0.1] * 64, None), (8, [700.0] * 64, 3), (9, [-0.001] * 64, 0), (10, [0.0] * 64, 0)]
    while len(rows) < n:
        label = draw.randrange(6)
        vector = [x + draw.gauss(0, 0.08) for x in centres[label]]
        if draw.random() < 0.3:
            vector = draw.choice(rows[10:] or [(0, vector)])[1]
        rows.append((len(rows) + 1, vector, label if draw.random() < 0.8 else draw.randrange(6)))
    extra = (7, "v", "p", "l", "b", "c")
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label, *extra) for i, v, label in rows]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def whole(vector, scale: int) -> list[int] | None:
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def clusters(rows, k: int = 16, rounds: int = 3) -> dict:
    points = {i: whole(v, 64) for i, v, *_ in rows if v is not None and len(v) == 64 and whole(v, 64) is not None}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in first]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assigned():
        return {i: min((apart(p, c), n) for n, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        near = assigned()
        for n in range(len(centroids)):
            own = [points[i] for i, (_, c) in near.items() if c == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    near = assigned()
    inertia = [sum(d for d, c in near.values() if c == n) for n in range(len(centroids))]
    return {i: (c, d, inertia[c], sum(inertia), centroids[c]) for i, (d, c) in near.items()}


def test_clusters(spark):
    rows = invented_vectors()
    found = {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in cluster_vectors(table(spark, rows)).collect()}
    assert found == clusters(rows)


def test_fewer_vectors_than_clusters(spark):
    rows = invented_vectors(14)
    found = {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in cluster_vectors(table(spark, rows)).collect()}
    assert found == clusters(rows)
    assert cluster_vectors(table(spark, rows).limit(0)).count() == 0


def test_planes_give_exact_products():
    draw = np.random.default_rng(1)
    for largest in (0, 1, 50, 1 << 20):
        one, other = draw.integers(-largest, largest + 1, (9, 64)), draw.integers(-3, 4, (5, 64))
        planes = bit_planes(one)
        assert (components(planes) == one).all()
        assert (products(planes[:, None], bit_planes(other)[None]) == one @ other.T).all()


def test_cluster_query(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").select("vec_id", "embedding").collect()]
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    want = {(i, *found[:4], digest(found[4])) for i, found in clusters(rows).items()}
    assert {tuple(r) for r in embedding_clusters(spark, f"{data_root}/sf0.001").collect()} == want


def negatives(rows, every: int, k: int = 5) -> set[tuple]:
    points = {i: (label, whole(v, 256)) for i, v, label, *_ in rows if label is not None and whole(v, 256) is not None}
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for anchor, (label, vector) in points.items():
        if anchor % every:
            continue
        ranked = sorted((-product(vector, v), i, other) for i, (other, v) in points.items())
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:k]:
            window = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score]
            out |= {(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(window[:k], 1)}
    return out


@pytest.mark.parametrize("held", [1, 32])
def test_hard_negatives(spark, monkeypatch, held):
    for name, value in (("ROWS_AT_ONCE", 50), ("ANCHORS_AT_ONCE", 9), ("HELD_BLOCKS", held)):
        monkeypatch.setattr(mining, name, value)
    rows = invented_vectors()
    found = hard_negatives(table(spark, rows), F.col("vec_id") % 4 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == negatives(rows, 4)


def test_hard_negatives_without_rows_or_anchors(spark):
    rows = table(spark, invented_vectors(40))
    assert hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_hard_negatives_among_equal_vectors(spark):
    rows = [(i, [1.0, 0.5], i % 2, *[None] * 6) for i in range(60)] + [(0, [2.0], 5, *[None] * 6)]
    got = {(r.positive_id, r.rank, r.negative_id) for r in hard_negatives(table(spark, rows), F.col("vec_id") == 0).collect()}
    assert got == {(positive, rank, 2 * rank - 1) for positive in (2, 4, 6, 8, 10) for rank in range(1, 6)}


def test_anchors_are_not_broadcast(spark):
    whole = mining._integers(table(spark, invented_vectors(50)), "embedding", 256)
    packed = mining._stored(mining._blocks(whole.withColumn("limits", F.array(F.lit(-mining.NONE))), 10), "blocks")
    plan = mining._search(packed, packed, True, 5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
