"""Splitting many texts into words at once, on Arrow columns inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at a time; bounds a task's memory whatever the batch size.
SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """All words of some texts in order; text ``i`` has ``words[offsets[i]:offsets[i + 1]]``."""

    words: pa.StringArray
    offsets: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES,
           max_rows: int = 65_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of ``column``, or one longer row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            limit = max_bytes + (ends[start - 1] if start else 0)
            stop = max(start + 1, min(int(np.searchsorted(ends, limit, "right")), start + max_rows))
            yield batch.slice(start, stop - start)
            start = stop
        # Spark keeps a task's Python process for later ones, and with it what Arrow holds ready.
        pa.default_memory_pool().release_unused()


def as_strings(column: pa.Array) -> pa.StringArray:
    """A text column with NULL read as the empty text."""
    return pc.fill_null(column.cast(pa.string()), "")


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Start of each run when runs of ``counts`` items lie one after another, and the end."""
    out = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def _split(texts: pa.StringArray) -> Words:
    lists = pc.ascii_split_whitespace(texts)
    words, bounds = lists.flatten(), offsets_of(pc.list_value_length(lists).to_numpy())
    full = pc.binary_length(words).to_numpy() > 0  # space at either end of a text leaves an empty word
    if not full.all():
        words, bounds = words.filter(pa.array(full)), offsets_of(full)[bounds]
    return Words(words, bounds)


def space_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words between ASCII white space (space and 0x09-0x0D); ``lower`` lower-cases A-Z only."""
    texts = as_strings(texts)
    return _split(pc.ascii_lower(texts) if lower else texts)


def _letter_table() -> np.ndarray:
    table = np.full(256, ord(" "), dtype=np.uint8)
    for keep in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(0x80, 0x100)):
        table[keep.start:keep.stop] = np.arange(keep.start, keep.stop)
    table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


_LETTERS = _letter_table()


def letter_words(texts: pa.Array) -> Words:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    texts = as_strings(texts)
    if not len(texts):
        return Words(pa.array([], pa.string()), np.zeros(1, dtype=np.int64))
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(_LETTERS[data]))
    return _split(plain)


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each item of runs bounded by ``offsets``, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def gather_runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``starts[i], starts[i] + 1, ...`` (``counts[i]`` of them) for every ``i`` in order."""
    bounds = offsets_of(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijective multiply-and-shift finaliser)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))
