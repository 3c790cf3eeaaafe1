"""Removing repeated passages by Rabin-Karp hashes of every fixed-length word window.

Each task hashes the windows of the documents it reads. Of windows that repeat within a slice of
them only the earliest can be the first of all, so only that one is compared further. Hashes are
dealt into groups, and each group finds where each of its windows occurs first. All later
occurrences are removed; overlapping ones merge into maximal intervals.

To keep the shuffle small, neighbouring windows go to the same group: a window is dealt by its
anchor, the few words in it with the least hash, which it shares with most windows around it and
with every equal one. So places are sent as runs of windows, and hashes as bare numbers.

Two windows count as equal if they are in one group and agree in 56 bits of their hash. Among ``n``
windows in ``g`` groups that joins about ``n ** 2 / g / 2 ** 57`` different pairs: 0.001 for
10 ** 8 windows in 70 groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from warmspell.llm.text import gather_runs, mix, offsets_of, owners, slices, space_words

BASE = np.uint64(0x9E3779B97F4A7C15)
ANCHOR_WORDS = 6
HASH_BYTES = 7
# Bytes of text whose windows are dealt together: the more, the more repeats are found at once.
DEALT_BYTES = 8 << 20
# Bytes of text whose windows one group compares, on average.
GROUP_BYTES = 12 << 20
LAST = (1 << 63) - 1


def word_hashes(words: pa.StringArray) -> np.ndarray:
    coded = pc.dictionary_encode(words)
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    return np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))[coded.indices.to_numpy()]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash, modulo 2 ** 64, of the ``size`` words from each word on, then mixed."""
    n = max(len(words) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= BASE
        out += words[k:k + n]
    return mix(out)


def least_of_next(values: np.ndarray, span: int) -> np.ndarray:
    """The least of the ``span`` values from each one on."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values, done = np.minimum(values[:len(values) - step], values[step:]), done + step
    return values


def _planes(values: np.ndarray, keep: int) -> bytes:
    """The low ``keep`` bytes of each number, first bytes first: alike ones compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :keep].T).tobytes()


def _numbers(data: bytes, keep: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(keep, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :keep] = planes.T
    return out.view("<u8")[:, 0]


def _runs(starts: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of the runs of consecutive ``starts`` that also end at ``breaks``."""
    first = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | breaks])[:len(starts)])
    return first, np.diff(np.append(first, len(starts)))


def _deal(part: pa.RecordBatch, size: int, groups: int, spare: int) -> Iterator[dict]:
    """Windows of a slice of documents by group, and those that are already known to repeat."""
    part = part.take(pc.sort_indices(part, [("doc_id", "ascending"), ("text_key", "ascending")]))
    doc_id, key = part.column("doc_id").to_numpy(), part.column("text_key").to_numpy()
    words, offsets = space_words(part.column("text"))
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    if not counts.sum():
        return
    hashed = word_hashes(words)
    at = gather_runs(offsets[:-1], counts)
    doc = np.repeat(np.arange(len(counts)), counts)
    windows = window_hashes(hashed, size)[at]
    anchor = min(ANCHOR_WORDS, size)
    group = (least_of_next(window_hashes(hashed, anchor), size - anchor + 1)[at] % np.uint64(groups)).astype(np.int64)
    start = at - offsets[doc]
    # Rows equal in id and text are one document: their windows have one place.
    rank = np.cumsum(np.concatenate([[0], (np.diff(doc_id) != 0) | (np.diff(key) != 0)]))
    place = (rank[doc] << 32) | start

    order = np.argsort(windows, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(windows[order]) != 0]))
    repeats = np.zeros(len(at), dtype=bool)
    repeats[order] = place[order] > np.repeat(place[order][first], np.diff(np.append(first, len(order))))

    def row(to: int, chosen: np.ndarray, hashes: bytes) -> dict:
        begin, length = _runs(at[chosen], np.diff(doc[chosen]) != 0)
        run = chosen[begin]
        return {"part": to, "docs": _planes(doc_id[doc[run]], 8), "keys": _planes(key[doc[run]], 4),
                "starts": _planes(start[run], 4), "lengths": _planes(length, 4), "hashes": hashes}

    if repeats.any():
        yield row(spare % groups, np.flatnonzero(repeats), b"")
    rest = np.flatnonzero(~repeats)
    rest = rest[np.argsort(group[rest], kind="stable")]
    bounds = offsets_of(np.bincount(group[rest], minlength=groups))
    for to in np.flatnonzero(np.diff(bounds)).tolist():
        chosen = rest[bounds[to]:bounds[to + 1]]
        yield row(to, chosen, _planes(windows[chosen], HASH_BYTES))


def _later(table: pa.Table) -> pa.Table:
    """Of a group's windows, the runs that also occur earlier."""
    rows = table.to_pylist()
    column = lambda name, keep: np.concatenate([_numbers(r[name], keep) for r in rows]).astype(np.int64)
    doc_id, start, length = column("docs", 8), column("starts", 4), column("lengths", 4)
    key = column("keys", 4).astype(np.uint32).astype(np.int32)
    hashes = column("hashes", HASH_BYTES)
    compared = np.repeat([bool(r["hashes"]) for r in rows], [len(r["docs"]) // 8 for r in rows])
    run = np.repeat(np.flatnonzero(compared), length[compared])
    at = gather_runs(start[compared], length[compared])
    # Places in order of id, text key and word, as one number each.
    by_doc = np.lexsort((key, doc_id))
    new = np.concatenate([[False], (np.diff(doc_id[by_doc]) != 0) | (np.diff(key[by_doc]) != 0)])[:len(by_doc)]
    rank = np.empty(len(by_doc), np.int64)
    rank[by_doc] = np.cumsum(new)
    place = (rank[run] << 32) | at
    order = np.argsort(hashes, kind="stable")
    if len(order):
        first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
        least = np.minimum.reduceat(place[order], first)
        later = np.sort(order[place[order] > np.repeat(least, np.diff(np.append(first, len(order))))])
    else:
        later = order
    begin, size = _runs(at[later], np.diff(run[later]) != 0)
    chosen = np.concatenate([np.flatnonzero(~compared), run[later][begin]])
    return pa.table({"doc_id": doc_id[chosen], "text_key": key[chosen],
                     "start": np.concatenate([start[~compared], at[later][begin]]),
                     "length": np.concatenate([length[~compared], size])})


def remove_repeats(docs: DataFrame, window: int = 20, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Texts without the passages of ``window`` or more words that also occur earlier.

    Words lie between ASCII white space and are compared unchanged. An occurrence is earlier if its
    document has a lesser id, or if it starts earlier in the same document. Windows are judged as
    the texts were, not on what is left.

    Returns ``doc_id``, ``n_words``, ``removed`` (``start`` and ``end``, in words, of each maximal
    interval) and ``text``: the words left, joined by one space. NULL texts have no words. Rows with
    a NULL id come after all others. Rows that share an id but not a text are told apart and ordered
    by a hash of the text; those equal in both are one document and lose the same words. Other
    columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.col("text").cast("string"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // group_bytes + 1
    keyed = docs.withColumn("text_key", F.hash("text"))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spare = TaskContext.get().partitionId()
        for part in slices(batches, max_bytes=DEALT_BYTES):
            spare += 1
            for row in _deal(part, window, groups, spare):
                yield pa.RecordBatch.from_pylist([row], schema=dealt)

    dealt = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in ("docs", "keys", "starts", "lengths", "hashes"))])
    runs = keyed.where(F.col("text").isNotNull()).mapInArrow(
        deal, "part int, docs binary, keys binary, starts binary, lengths binary, hashes binary")
    later = runs.groupBy("part").applyInArrow(_later, "doc_id long, text_key int, start long, length long")
    later = later.groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, offsets = space_words(part.column("text"))
            starts, lengths = part.column("starts"), part.column("lengths")
            per_doc = pc.fill_null(pc.list_value_length(starts), 0).to_numpy()
            begin = starts.flatten().to_numpy() + np.repeat(offsets[:-1], per_doc)
            end = begin + lengths.flatten().to_numpy() + window - 1
            edges = np.bincount(begin, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            at = np.flatnonzero(gone)
            doc = owners(offsets)[at]
            first, size = _runs(at, np.diff(doc) != 0)
            left = pa.ListArray.from_arrays(pa.array(offsets_of(~gone)[offsets].astype(np.int32)), words.filter(pa.array(~gone)))
            low = at[first] - offsets[doc[first]]
            spans = pa.StructArray.from_arrays([pa.array(low), pa.array(low + size)], names=["start", "end"])
            per_doc = offsets_of(np.bincount(doc[first], minlength=part.num_rows)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(per_doc), spans), pc.binary_join(left, " ")],
                names=["doc_id", "n_words", "removed", "text"])

    out = keyed.join(later, ["doc_id", "text_key"], "left").select("doc_id", "text", "starts", "lengths").mapInArrow(
        remove, "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))
