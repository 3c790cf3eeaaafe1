"""Vectors clustered around centroids, with exact distances from bit planes.

Components become small integers. A vector of 64 components is then a few 64-bit numbers: plane
``i`` holds bit ``i`` of every component, and the last plane their signs (two's complement). The
product of two vectors is the weighted sum, over all pairs of planes, of the bits that both have:

    x . c = sum over i, j of  w_i * w_j * popcount(X_i & C_j),    w = 1, 2, 4, ..., -2^last

so distances are exact integers and no result depends on the order of a sum. The packed vectors are
stored once, a quarter of their first size or less; each round reads them and sends on one row of
sums for each task and centroid.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmspell.session import fresh_dir

COMPONENTS = 64
# Integer components are held to this size either way, so that sums of squares fit 64 bits.
LARGEST = 1 << 20
SUMS = [f"sum_{i}" for i in range(COMPONENTS)]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Planes of integer vectors ``(n, 64)``, as many as the largest component needs."""
    width = int((values ^ (values >> 63)).max(initial=0)).bit_length() + 1
    bits = (values[:, None, :] >> np.arange(width)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[..., 0]


def plane_weights(width: int) -> np.ndarray:
    weights = 1 << np.arange(width, dtype=np.int64)
    weights[-1] *= -1
    return weights


def components(planes: np.ndarray) -> np.ndarray:
    """The integer vectors that planes were made from."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return np.einsum("nwc,w->nc", bits, plane_weights(planes.shape[1]))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of vectors given by their planes (last axis); other axes are matched as numpy does."""
    total = np.zeros(np.broadcast_shapes(left.shape[:-1], right.shape[:-1]), dtype=np.int64)
    for i, a in enumerate(plane_weights(left.shape[-1])):
        for j, b in enumerate(plane_weights(right.shape[-1])):
            total += np.bitwise_count(left[..., i] & right[..., j]) * (a * b)
    return total


def _pack(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column("vector")), COMPONENTS))
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            finite = np.isfinite(values).all(axis=1)  # NULL reads as NaN
            planes = bit_planes(np.clip(np.floor(values[finite] * scale), -LARGEST, LARGEST).astype(np.int64))
            offsets = np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1]
            packed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(planes.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(finite)), packed], names=["vec_id", "planes"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.mapInArrow(run, "vec_id long, planes array<long>")


def _planes(column: pa.ListArray) -> np.ndarray:
    """Planes of a batch; vectors packed with fewer repeat their sign plane."""
    sizes = pc.list_value_length(column).to_numpy()
    ends = np.cumsum(sizes)
    places = np.minimum((ends - sizes)[:, None] + np.arange(sizes.max(initial=1)), ends[:, None] - 1)
    return column.flatten().to_numpy()[places].view(np.uint64)


class Nearest(NamedTuple):
    planes: np.ndarray
    cluster: np.ndarray
    distance: np.ndarray


def nearest(column: pa.ListArray, centroids: np.ndarray) -> Nearest:
    """The nearest centroid of each packed vector, the first of equally near ones, and its squared distance."""
    planes, centres = _planes(column), bit_planes(centroids)
    apart = products(centres, centres) - 2 * products(planes[:, None], centres[None])
    cluster = apart.argmin(axis=1)
    return Nearest(planes, cluster, apart[np.arange(len(planes)), cluster] + products(planes, planes))


def _totals(packed: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of each centroid, their summed squared distance and their component sums."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), 2 + COMPONENTS), dtype=np.int64)
        for batch in batches:
            found = nearest(batch.column("planes"), centroids)
            rows = np.column_stack([np.ones_like(found.distance), found.distance, components(found.planes)])
            for cluster in np.unique(found.cluster):
                totals[cluster] += rows[found.cluster == cluster].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids))), *map(pa.array, totals.T)], names=["cluster", *names])

    names = ["n", "distance", *SUMS]
    sums = packed.select("planes").mapInArrow(run, "cluster long, " + ", ".join(f"{c} long" for c in names))
    found = np.zeros((len(centroids), len(names)), dtype=np.int64)
    for row in sums.groupBy("cluster").agg(*(F.sum(c) for c in names)).collect():  # a row per centroid
        found[row[0]] = row[1:]
    return found[:, 0], found[:, 1], found[:, 2:]


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, scale: int = 64,
                    vector: str = "embedding") -> DataFrame:
    """Cluster vectors of 64 components by ``rounds`` of nearest-centroid averaging.

    Each component ``x`` counts as the integer ``floor(scale * x)``, held to 2^20 either way.
    Centroids start as the vectors least by the SHA-256 of ``<seed>:<vec_id>``. Each round gives
    every vector to its nearest centroid (the first of equally near ones) and moves the centroid to
    the floor of its vectors' mean; a centroid without vectors stays.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid``. Vectors of another length, or
    with a component that is NULL or not finite, are left out. Repeated rows each count. With fewer
    vectors than ``clusters`` there are as many clusters as vectors. Other columns are ignored.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "bit_planes")
    _pack(vectors, vector, scale).write.parquet(path)
    packed = spark.read.parquet(path)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(order, "planes").limit(clusters).select("planes").toArrow()["planes"].combine_chunks()
    centroids = components(_planes(first)) if len(first) else np.zeros((1, COMPONENTS), np.int64)
    for _ in range(rounds):
        n, _, sums = _totals(packed, centroids)
        centroids = np.where(n[:, None] > 0, sums // np.maximum(n, 1)[:, None], centroids)
    _, inertia, _ = _totals(packed, centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = nearest(batch.column("planes"), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(found.cluster, pa.int32()), pa.array(found.distance), pa.array(inertia[found.cluster]),
                 pa.array(np.full(batch.num_rows, inertia.sum())), pa.array(list(centroids[found.cluster]), pa.list_(pa.int64()))],
                names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"])

    return packed.mapInArrow(assign, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
