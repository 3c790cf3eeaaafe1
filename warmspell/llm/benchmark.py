"""Finding benchmark passages in documents by a prefix-filtered set join.

Each benchmark text is cut into windows of consecutive words. A window occurs in a document
only if all of its words do, so its rarest word alone is a sufficient prefix: words are ordered
by how often the documents hold them, and only documents' occurrences of a window's rarest word
are joined with the window. The place of the word in the window then fixes where the window
would start; it must lie within the document (length and position bounds), and its other words
are compared, rarest first, until one differs or all are confirmed in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmspell.llm.text import gather_runs, letter_words, offsets_of, owners, slices
from warmspell.session import fresh_dir

# Benchmark windows that one pass over the documents looks for; more take more passes.
WINDOWS_PER_PASS = 250_000
# Candidate places compared at a time.
CANDIDATES = 1 << 20


def _windows(texts: pa.Array, size: int) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Every window of some texts: all words, and each window's text and word bounds."""
    words, bounds = letter_words(texts)
    counts = np.diff(bounds)
    per_text = np.where(counts == 0, 0, np.maximum(1, counts - size + 1))
    starts = gather_runs(bounds[:-1], per_text)
    text = np.repeat(np.arange(len(counts)), per_text)
    return words, text, np.stack([starts, starts + np.minimum(size, counts[text])], axis=1)


class WindowIndex:
    """Windows by their rarest word."""

    def __init__(self, texts: list[str | None], size: int):
        words, self.item, spans = _windows(pa.array(texts, pa.string()), size)
        coded = pc.dictionary_encode(words)
        self.vocabulary, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int32)
        self.length = (spans[:, 1] - spans[:, 0]).astype(np.int32)
        self.size = int(self.length.max(initial=1))
        self.words = np.full((len(spans), self.size), -1, dtype=np.int32)
        for k in range(self.size):
            has = self.length > k
            self.words[has, k] = codes[spans[has, 0] + k]

    def order(self, frequency: np.ndarray) -> None:
        """Rank each window's places by how rare their word is, and index windows by the first."""
        rank = np.where(self.words >= 0, np.append(frequency, 0)[self.words], np.iinfo(np.int64).max)
        self.places = np.argsort(rank, axis=1, kind="stable").astype(np.int32)
        first = self.words[np.arange(len(self.words)), self.places[:, 0]]
        self.by_word = np.argsort(first, kind="stable")
        self.bounds = offsets_of(np.bincount(first, minlength=len(self.vocabulary)))

    def find(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in documents' words, as (first word, window) pairs."""
        places = np.flatnonzero(codes >= 0)
        per_place = np.diff(self.bounds)[codes[places]]
        places, per_place = places[per_place > 0], per_place[per_place > 0]
        begin = offsets[:-1][np.searchsorted(offsets, places, "right") - 1]
        end = offsets[np.searchsorted(offsets, places, "right")]
        found = []
        cuts = np.searchsorted(np.cumsum(per_place), np.arange(0, per_place.sum(), CANDIDATES), "left")
        for a, b in zip(cuts, [*cuts[1:], len(places)]):
            n = per_place[a:b]
            window = self.by_word[gather_runs(self.bounds[codes[places[a:b]]], n)]
            start = np.repeat(places[a:b], n) - self.places[window, 0]
            fits = (start >= np.repeat(begin[a:b], n)) & (start + self.length[window] <= np.repeat(end[a:b], n))
            start, window = start[fits], window[fits]
            for k in range(1, self.size):
                place = self.places[window, k]
                past = k >= self.length[window]
                same = past | (codes[np.where(past, start, start + place)] == self.words[window, place])
                start, window = start[same], window[same]
            found.append((start, window))
        starts, windows = zip(*found) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
        return np.concatenate(starts), np.concatenate(windows)


def _frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Occurrences in all documents of each word of a vocabulary."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for part in slices(batches):
            codes = pc.fill_null(pc.index_in(letter_words(part.column("text")).words, vocabulary), len(vocabulary))
            total += np.bincount(codes.to_numpy(), minlength=len(total))
        word = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], names=["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(vocabulary), dtype=np.int64)
    out[rows["word"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def _search(docs: DataFrame, ids: list[str | None], texts: list[str | None], size: int) -> DataFrame:
    """One pass over the documents for some benchmark texts."""
    index = WindowIndex(texts, size)
    index.order(_frequencies(docs, index.vocabulary))
    names = pa.array(sorted({i for i in ids if i is not None}), pa.string())
    name = pc.fill_null(pc.index_in(pa.array(ids, pa.string()), names), -1).to_numpy()[index.item]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, offsets = letter_words(part.column("text"))
            codes = pc.fill_null(pc.index_in(words, index.vocabulary), -1).to_numpy()
            start, window = index.find(codes, offsets)
            # +1 where a window begins and -1 after its end: a word is hit while the sum is above 0.
            edges = np.bincount(start, minlength=len(words) + 1) - np.bincount(
                start + index.length[window], minlength=len(words) + 1)
            hit = np.flatnonzero(np.cumsum(edges) > 0)
            of_hit = np.searchsorted(offsets, hit, "right") - 1
            found = np.stack([np.searchsorted(offsets, start, "right") - 1, name[window]])
            found = np.unique(found[:, found[1] >= 0], axis=1)
            lists = lambda rows, values: pa.ListArray.from_arrays(
                pa.array(offsets_of(np.bincount(rows, minlength=part.num_rows)).astype(np.int32)), values)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(np.diff(offsets)),
                 lists(of_hit, pa.array((hit - offsets[of_hit]).astype(np.int32))),
                 lists(found[0], names.take(pa.array(found[1])))],
                names=["doc_id", "text_key", "n_words", "hit_words", "items"])

    return docs.mapInArrow(run, "doc_id long, text_key long, n_words long, hit_words array<int>, items array<string>")


def _passes(benchmark: DataFrame, most: int) -> Iterator[tuple[list, list]]:
    """Benchmark ids and texts in lots of about ``most`` windows, or one longer text."""
    ids, texts, windows = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        windows += len(row[1] or "") // 4
        if windows >= most:
            yield ids, texts
            ids, texts, windows = [], [], 0
    yield ids, texts


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """Words of each document that lie in a passage shared with a benchmark text.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case. A passage
    is ``window`` consecutive words of a benchmark text, or the whole text if it has fewer.

    Returns ``doc_id``, ``text_key`` (the text's ``xxhash64``), ``n_words``, ``hit_words`` (places
    of the words, ascending, from 0) and ``items`` (ids, as strings, of the benchmark texts with a
    shared passage, sorted). NULL texts have no words on either side. A benchmark text with a NULL
    id marks words but is not listed; texts that share an id count as one. Document rows equal in
    id and text give one row. Other columns are ignored; an empty benchmark hits nothing.

    The benchmark is searched for in lots of bounded size, each in one pass over the documents. A
    lot's result is written before the next is searched for, so the driver never holds them all.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    spark, work = docs.sparkSession, fresh_dir(docs.sparkSession, "passages")
    for number, (ids, texts) in enumerate(_passes(benchmark, windows_per_pass)):
        found = _search(keyed, ids, texts, window)
        # The first lot's result has a row for every document, the others' only for those they hit.
        (found.where(F.size("hit_words") > 0) if number else found).write.parquet(f"{work}/lot={number}")
    every = spark.read.parquet(work)
    merged = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return every.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), merged("hit_words"), merged("items"))
