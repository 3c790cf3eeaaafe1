"""Hard negatives: for each anchor and each of its positives, the best-scored rows of other labels
that score close below that positive.

An anchor's positives each ask for rows in their own score window, and the windows overlap. Their
upper limits, the positives' scores, cut the scores into slots that do not overlap. So every row
is looked at once for an anchor, not once for each positive:

1. each slot keeps its best few rows, first within a task and then over all tasks;
2. a positive's window holds its own slot and all slots below, so its rows are the best of these
   slots' rows, down to the window's lower limit.

Anchors are matched with all rows in blocks: rows are packed by the thousand and dealt into chunks,
the few anchors go to every chunk, and a block of scores is one matrix product. What a task sends on
is bounded by its anchors, however many rows of one label or one score there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warmspell.session import fresh_dir

# Vectors in a block of rows and in a block of anchors.
ROWS_AT_ONCE = 4096
ANCHORS_AT_ONCE = 1024
# Blocks of anchors whose best rows a task holds before it sends them on.
HELD_BLOCKS = 32
# Chunks of rows for each core of the cluster.
CHUNKS_PER_CORE = 3
# Integer components are held to this size either way, so that scores fit 64 bits a hundred times.
LARGEST = 1 << 24
NONE = -(1 << 62)


class Vectors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    limits: np.ndarray  # of anchors: upper limits of their slots, falling

    def packed(self) -> dict:
        return {"ids": self.ids.astype("<i8").tobytes(), "labels": self.labels.astype("<i8").tobytes(),
                "vectors": self.values.astype("<i4").tobytes(), "limits": self.limits.astype("<i8").tobytes()}


def unpacked(row: dict) -> Vectors:
    ids = np.frombuffer(row["ids"], "<i8")
    return Vectors(ids, np.frombuffer(row["labels"], "<i8"), np.frombuffer(row["vectors"], "<i4").reshape(len(ids), -1),
                   np.frombuffer(row["limits"], "<i8").reshape(len(ids), -1))


PACKED = "ids binary, labels binary, vectors binary, limits binary"


def _integers(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """Rows with an id, a label and only finite components, as integers."""
    x = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), x.alias("vector")).dropna()
    rows = rows.where(F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))))
    held = lambda v: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), v * scale))
    return rows.withColumn("vector", F.transform("vector", lambda v: F.floor(held(v)).cast("int")))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed by up to ``size``, by rising id within a block, with a number for each block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size).sort_by("id")
                lists, limits = part.column("vector").to_pylist(), part.column("limits").to_pylist()
                values = np.zeros((len(lists), max(map(len, lists))), dtype=np.int32)
                for row, found in zip(values, lists):
                    row[:len(found)] = found
                upper = np.full((len(lists), max(map(len, limits))), NONE, dtype=np.int64)
                for row, found in zip(upper, limits):
                    row[:len(found)] = found
                packed = Vectors(part.column("id").to_numpy(), part.column("label").to_numpy(), values, upper).packed()
                yield pa.RecordBatch.from_pylist([{"block": name} | packed])
                name += 1

    limits = F.col("limits") if "limits" in rows.columns else F.array().cast("array<long>")
    return rows.select("id", "label", "vector", limits.alias("limits")).mapInArrow(run, f"block long, {PACKED}")


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; a shorter vector counts as ending in zeros."""
    size = min(left.shape[1], right.shape[1])
    left, right = left[:, :size].astype(np.int64), right[:, :size].astype(np.int64)
    if size * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < 1 << 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)  # no sum is rounded
    return left @ right.T


def best_in_slots(anchors: Vectors, rows: Vectors, same: bool, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``best`` rows in each slot of each anchor: ``(anchors, slots, best)``.

    Rows have the anchor's label and another id if ``same``, else another label. Slot ``j`` holds
    scores up to limit ``j`` and above limit ``j + 1``. Equal scores go by rising id.
    """
    found = scores(anchors.values, rows.values)
    alike = anchors.labels[:, None] == rows.labels
    found[~(alike & (anchors.ids[:, None] != rows.ids) if same else ~alike)] = NONE
    shape = (*anchors.limits.shape, best)
    top, ids, each = np.full(shape, NONE), np.zeros(shape, np.int64), np.arange(len(found))
    below = np.column_stack([anchors.limits[:, 1:], np.full(len(found), NONE)])
    for slot in range(shape[1]):
        left = np.where((found <= anchors.limits[:, slot, None]) & (found > below[:, slot, None]), found, NONE)
        for place in range(best):
            at = left.argmax(axis=1)  # the first of equals, so the least id
            top[:, slot, place], ids[:, slot, place] = left[each, at], rows.ids[at]
            left[each, at] = NONE
    return top, ids


def merged(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], best: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of two sets of rows for each slot."""
    top, ids = (np.concatenate(pair, axis=-1) for pair in zip(one, other))
    order = np.lexsort((ids, -top), axis=-1)[..., :best]
    return np.take_along_axis(top, order, -1), np.take_along_axis(ids, order, -1)


def _search(rows: DataFrame, anchors: DataFrame, same: bool, best: int, lowest: int | None = None) -> DataFrame:
    """The ``best`` rows of each anchor and slot over all blocks: ``anchor_id``, ``slot``, ``score``, ``id``.

    ``lowest`` leaves out rows that score less than so many percent of their slot's upper limit:
    they are in no window."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[Vectors, tuple[np.ndarray, np.ndarray]]] = {}

        def send() -> Iterator[pa.RecordBatch]:
            for asked, (top, ids) in held.values():
                wanted = top > NONE
                if lowest is not None:
                    wanted &= 100 * np.maximum(top, NONE // 100) >= lowest * np.maximum(asked.limits, NONE // 100)[..., None]
                anchor, slot, _ = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays([pa.array(asked.ids[anchor]), pa.array(slot, pa.int32()), pa.array(top[wanted]),
                                                  pa.array(ids[wanted])], names=["anchor_id", "slot", "score", "id"])
            held.clear()

        for batch in batches:
            for row in batch.to_pylist():
                asked = unpacked(row["asked"])
                found = best_in_slots(asked, unpacked(row["there"]), same, best)
                key = row["asked"]["ids"]
                held[key] = asked, merged(held[key][1], found, best) if key in held else found
                if len(held) >= HELD_BLOCKS:
                    yield from send()
        yield from send()

    # Every chunk holds all anchors: a few chunks for each core keep these copies in bounds.
    spark = rows.sparkSession
    chunks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism)
    packed = F.struct("ids", "labels", "vectors", "limits")
    there = rows.select((F.col("block") % chunks).cast("int").alias("chunk"), packed.alias("there"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), packed.alias("asked"))
    # Merged, as all those copies are too much for a broadcast, which the driver would have to hold.
    found = there.join(asked.hint("merge"), "chunk").select("asked", "there").mapInArrow(run, "anchor_id long, slot int, score long, id long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= best)


def _stored(rows: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, lowest: int = 80,
                   scale: int = 256, vector: str = "embedding") -> DataFrame:
    """Hard negatives of the rows where ``anchors`` holds, searched among all rows.

    A score is the inner product of integer vectors ``floor(scale * x)`` (held to 2^24 either way; a
    shorter vector counts as ending in zeros). Higher scores come first, equal ones by rising
    ``vec_id``. An anchor's positives are its first other rows of the same ``label``. For each, the
    first rows of other labels follow that score at most as much as the positive and at least
    ``lowest`` percent of that.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; a positive without such rows has none. Rows whose id, label or vector is NULL,
    or with a component that is NULL or not finite, take no part. Rows that repeat an id each count as
    candidates; of anchors with one id, the least by label and vector asks. Other columns are ignored.
    """
    whole = _integers(vectors.where(F.col("vec_id").isNotNull()), vector, scale)
    rows = _stored(_blocks(whole, ROWS_AT_ONCE), "vector_blocks")
    asking = _integers(vectors.where(anchors), vector, scale).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    asking = _stored(asking.select("id", "row.*"), "anchors")
    blocks = max(1, -(-asking.count() // ANCHORS_AT_ONCE))

    def packed(rows: DataFrame) -> DataFrame:
        return _blocks(rows.repartition(blocks), ANCHORS_AT_ONCE)

    no_limit = F.array(F.lit(-NONE))
    near = _search(rows, packed(asking.withColumn("limits", no_limit)), True, positives)
    near = _stored(near.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("limits"))
    slots = _search(rows, packed(asking.join(limits, "id")), False, negatives, lowest)

    # At most `positives` slots of `negatives` rows for an anchor: best first, whatever their slot.
    best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), F.col("id"), F.col("slot"))))
    slots = slots.groupBy("anchor_id").agg(best.alias("found"))
    reached = F.slice(F.filter("found", lambda n: n["slot"] >= F.col("place") - 1), 1, negatives)
    window = F.filter(reached, lambda n: -100 * n["below"] >= lowest * F.col("positive_score"))
    return near.join(slots, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("at", "n")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias("negative_id"), "positive_score",
        (-F.col("n.below")).alias("negative_score"))
