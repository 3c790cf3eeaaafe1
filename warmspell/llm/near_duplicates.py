"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints that differ in at most ``r`` of 64 bits are found through ``2 ** (r + 1) - 1`` masks.
Each bit position carries one of the nonzero vectors of ``r + 1`` bits; a mask, itself such a
vector, keeps the positions whose vector has an odd product with it. For any ``r`` positions there
is a mask that keeps none of them, so two fingerprints that differ only there agree under it:
every pair within the radius meets in some table.

Only distinct fingerprints are compared. Within a bucket they are linked through the points
half-way between them: two that differ in at most ``r`` bits both lie within ``r / 2`` bits of some
point, and all fingerprints around one point are within ``r`` of each other. As the fingerprints of a
bucket differ only in bits that its mask leaves free, a point differs from them only there. Each links
to the least fingerprint around each such point, so every fingerprint makes the same number of rows,
however crowded its buckets are, and no bucket is ever turned into pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from warmspell.llm.components import connected_components
from warmspell.llm.text import offsets_of, owners, slices, space_words
from warmspell.session import fresh_dir

BITS = 64
# Bytes of text whose shingles are hashed at a time; their places take many times as much.
HASHED_BYTES = 1 << 20


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """Masks of which, for any ``radius`` bit positions, at least one keeps none of them."""
    vectors = range(1, 1 << (radius + 1))
    carried = [vectors[i % len(vectors)] for i in range(BITS)]
    return [sum(1 << i for i, v in enumerate(carried) if (v & mask).bit_count() % 2) for mask in vectors]


def fingerprints(texts: pa.Array, shingle: int, seed: int = 42) -> np.ndarray:
    """SimHash of each text over runs of ``shingle`` words, A-Z in lower case, as signed 64-bit.

    A bit is 1 if it is 1 in over half the shingles' XXH64 hashes. Repeated shingles count each
    time; fewer words make one shingle; a text without words has the fingerprint 0.
    """
    words, offsets = space_words(texts, lower=True)
    sizes = pc.binary_length(words).to_numpy().astype(np.int64) + 1
    at = offsets_of(sizes)
    joined = "".join(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ").to_pylist()).encode()
    counts = np.diff(offsets)
    n = np.where(counts == 0, 0, np.maximum(1, counts - shingle + 1))
    bounds = offsets_of(n)
    first = np.repeat(offsets[:-1], n) + np.arange(bounds[-1]) - np.repeat(bounds[:-1], n)
    last = np.minimum(first + shingle, np.repeat(offsets[1:], n))
    out = np.zeros(len(counts), dtype=np.uint64)
    some = np.flatnonzero(n)
    # Texts are hashed in lots, as the bits of a shingle take 64 bytes.
    for lot in np.split(some, np.flatnonzero(np.diff(bounds[some] >> 18)) + 1):
        if not len(lot):
            continue
        a, b = bounds[lot[0]], bounds[lot[-1] + 1]
        hashes = np.array([xxh64_intdigest(joined[i:j], seed) for i, j in zip(at[first[a:b]].tolist(), (at[last[a:b]] - 1).tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, bounds[lot] - a, axis=0, dtype=np.int32)
        out[lot] = np.packbits(2 * ones > n[lot][:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out.view(np.int64)


def fingerprint_table(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (signed 64-bit) of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=HASHED_BYTES):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(fingerprints(part.column("text"), shingle))],
                names=["doc_id", "text_key", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def links_within(points: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that join just those distinct ``fingerprint`` values that a chain of steps of
    at most ``radius`` bits joins. ``radius`` must be even."""
    if radius % 2 or radius < 0:
        raise ValueError("the radius must be even, so that there are points half-way")
    tables = [(_signed(m), [1 << i for i in range(BITS) if not m >> i & 1]) for m in covering_masks(radius)]
    flips = [(t, _signed(sum(chosen))) for t, (_, free) in enumerate(tables) for n in range(radius // 2 + 1) for chosen in combinations(free, n)]
    flips = points.sparkSession.createDataFrame(flips, "t int, flip long")  # as many as the radius asks for
    placed = points.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(len(tables) - 1))).alias("t"))
    around = placed.join(F.broadcast(flips), "t").select("t", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"), "fingerprint")
    # A point has a bounded number of neighbours, so no window is large.
    least = F.min("fingerprint").over(Window.partitionBy("t", "point"))
    return around.select(least.alias("a"), F.col("fingerprint").alias("b")).where("a != b")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Groups of texts whose fingerprints a chain of small differences joins.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``: the least id of the
    group, that of the row itself if it is alone. NULL texts have no words; texts without words
    share the fingerprint 0 and are linked like any others. Rows with a NULL id are in groups but
    name none, so a group of only such rows has a NULL ``component_id``. Repeated rows stay.
    Other columns are ignored.

    Further, ``text_key`` is the text's ``xxhash64``, and ``kept`` marks one text of each group: of
    those with the least id, or with none if the whole group has none, the one with the least key.
    """
    spark, work = docs.sparkSession, fresh_dir(docs.sparkSession, "fingerprints")
    fingerprint_table(docs, shingle).write.parquet(f"{work}/docs")
    marked = spark.read.parquet(f"{work}/docs")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")  # NULL ids come last
    marked.groupBy("fingerprint").agg(F.min(place).alias("least")).write.parquet(f"{work}/distinct")
    points = spark.read.parquet(f"{work}/distinct")
    roots = connected_components(links_within(points, radius))
    rooted = points.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("first"))
    named = rooted.join(least, "root").select("fingerprint", "first")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return marked.join(named, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"), "text_key", kept.alias("kept"))
