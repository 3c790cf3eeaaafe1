"""Packing documents into fixed-length training sequences of balanced cost."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmspell.llm.text import offsets_of, slices
from warmspell.llm.token_ids import encoder

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def assign(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents in as few sequences of ``capacity`` tokens as can hold them.

    A piece of ``n`` tokens costs ``n + quadratic * n ** 2``: the linear layers, and attention
    within the piece. Whole sequences are cut off long documents first. What is left is placed
    by descending length, each in the sequence of least cost that has room for it; only if none
    has, the piece is cut to fill the cheapest that is not full.

    Returns ``(document, start in it, length, sequence, offset in it)`` per piece.
    """
    pieces, sequence = [], 0
    for doc in np.flatnonzero(lengths >= capacity).tolist():
        for start in range(0, int(lengths[doc]) // capacity * capacity, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
    rest = lengths % capacity
    order = np.argsort(-rest, kind="stable")
    room = np.full(int(-(-rest.sum() // capacity)), capacity)
    cost = np.zeros(len(room))
    for doc in order[:np.count_nonzero(rest)].tolist():
        start, left = int(lengths[doc] - rest[doc]), int(rest[doc])
        while left:
            open_to = np.flatnonzero(room >= left)
            if not len(open_to):
                open_to = np.flatnonzero(room)
            s = int(open_to[cost[open_to].argmin()])
            n = min(left, int(room[s]))
            pieces.append((doc, start, n, sequence + s, capacity - int(room[s])))
            start, left = start + n, left - n
            room[s] -= n
            cost[s] += n + quadratic * n * n
    return pieces


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, quadratic: float = 1 / 2048,
         pool_bytes: int = 12 << 20) -> DataFrame:
    """Cut and place every document's tokens in sequences of at most ``capacity`` tokens.

    Each task packs the documents it reads, in pools of about ``pool_bytes`` of text, so no
    row is shuffled and at most the last sequences of a pool, together, miss up to one
    sequence's worth of tokens.

    Returns a row per piece: its document, ``start`` and ``length`` there, the document's
    ``doc_tokens``, the ``sequence_id`` and the ``offset`` there, and its ``ids`` (little-endian
    unsigned 32-bit integers). NULL text counts as empty; every document ends with ``end_id``.
    Rows with equal or NULL ``doc_id`` are packed as separate documents. Other columns are
    ignored; an empty table gives no rows.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for part in slices(batches, max_bytes=pool_bytes):
            ids, bounds = encoder(tokenizer).encode(part.column("text"), end_id)
            lengths = np.diff(bounds)
            doc, start, length, sequence, offset = np.array(assign(lengths, capacity, quadratic), dtype=np.int64).T
            order = np.lexsort((offset, sequence))
            doc, start, length, sequence, offset = (x[order] for x in (doc, start, length, sequence, offset))
            at = bounds[doc] + start
            data = np.concatenate([ids[a:b] for a, b in zip(at.tolist(), (at + length).tolist())]).astype("<u4", copy=False)
            blobs = pa.Array.from_buffers(pa.binary(), len(doc), [
                None, pa.py_buffer((offsets_of(length) * 4).astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(lengths[doc]),
                 pa.array(sequence + first), pa.array(offset), blobs],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            first += int(sequence.max()) + 1
        encoder(tokenizer).known.clear()  # Spark keeps the task's Python process, and all it remembers, for later work

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
