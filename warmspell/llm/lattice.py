"""Text likelihood by a subword lattice: the summed probability of all segmentations.

The pieces of a public tokenizer file span a lattice over each word: every way to cut the word
into pieces is a path. A path's weight is the product of its pieces' probabilities, and a word's
probability is the sum over all paths, found by a forward recursion in log space. Some pieces end
a word and others don't, so no piece crosses a word's end. Piece probabilities start from the
vocabulary's own order (frequent pieces come first) and are then fitted to the training texts:
each round counts how often each piece is expected on the paths of every distinct word.

One more path spans a word whole: with its share of the training words, less a discount. The
discounts of all words are what the paths through pieces share, so that all words' probabilities
sum to one. Words are counted for each kind of text (such as its language) apart, and a text's
probability is summed over the kinds. Within a text, a word becomes likelier each time it occurs:
its words are drawn from a Dirichlet distribution around the kind's.

Words are counted and scored once each, however many texts hold them. A task lists the distinct
words of the texts it reads and deals them by hash into parts, each of which is counted and scored
in one place; the scores then go back to where the words came from. Lists travel packed, a row for
each slice of texts and part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from warmspell.llm.text import offsets_of, owners, slices, space_words
from warmspell.session import fresh_dir

WORD_END = "</w>"
# Words whose lattices are held at a time.
WORDS_AT_ONCE = 30_000
# Bytes of text whose words are listed together: the more, the fewer words are listed twice.
LISTED_BYTES = 12 << 20
# Bytes of text whose words one task counts and scores, on average.
GROUP_BYTES = 24 << 20


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for
    themselves, the others for 256 and on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class Pieces:
    """A vocabulary of pieces within and at the end of words, as a tree of bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        byte = _byte_characters()
        found = {}
        for token, rank in sorted(Tokenizer.from_file(path).get_vocab(with_added_tokens=False).items(), key=lambda x: x[1]):
            text = token.removesuffix(WORD_END)
            if text and all(c in byte for c in text):
                found.setdefault((bytes(byte[c] for c in text), text != token), rank)
        for missing in ((bytes([b]), end) for b in range(256) for end in (False, True)):
            found.setdefault(missing, len(found))
        self.rank = np.array(list(found.values()))
        nodes: dict[bytes, int] = {b"": 0}
        inner = sorted({text[:n] for text, _ in found for n in range(1, len(text))}, key=lambda t: (len(t), t))
        nodes |= {text: n for n, text in enumerate(inner, 1)}
        self.inner = len(nodes)
        for text, _ in found:
            nodes.setdefault(text, len(nodes))
        self.child = np.full((self.inner, 256), -1, np.int32)
        for text, node in nodes.items():
            if text:
                self.child[nodes[text[:-1]], text[-1]] = node
        self.within, self.at_end = np.full(len(nodes), -1, np.int32), np.full(len(nodes), -1, np.int32)
        for piece, (text, end) in enumerate(found):
            (self.at_end if end else self.within)[nodes[text]] = piece

    def edges(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in some words: byte before the first, byte after the last, piece."""
        last = np.repeat(bounds[1:], np.diff(bounds))
        start, node, end, found = np.arange(len(data)), np.zeros(len(data), np.int32), np.arange(len(data)), []
        while len(start):
            node = self.child[node, data[end]]
            there = node >= 0
            start, node, end = start[there], node[there], end[there] + 1
            final = end == last[start]
            piece = np.where(final, self.at_end[node], self.within[node])
            some = piece >= 0
            found.append((start[some], end[some], piece[some]))
            on = ~final & (node < self.inner)
            start, node, end = start[on], node[on], end[on]
        return tuple(np.concatenate(x) for x in zip(*found))


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    """The vocabulary of a tokenizer file, loaded once per Python process."""
    return Pieces(path)


def _sum_paths(edges: tuple, step: np.ndarray, n: int, first: np.ndarray, to: int, weights: np.ndarray) -> np.ndarray:
    """Log of the summed weight of all paths from the points ``first`` to every point.

    ``edges[to]`` are the points that edges lead to and ``edges[1 - to]`` those they leave; ``step``
    orders them so that each point is complete before an edge leaves it.
    """
    out = np.full(n, -np.inf)
    out[first] = 0.0
    order = np.lexsort((edges[to], step))
    target, source, weights, step = edges[to][order], edges[1 - to][order], weights[order], step[order]
    cuts = np.append(np.flatnonzero(np.concatenate([[True], np.diff(step) != 0])[:len(step)]), len(step))
    for a, b in zip(cuts, cuts[1:]):
        value, point = out[source[a:b]] + weights[a:b], target[a:b]
        head = np.flatnonzero(np.concatenate([[True], np.diff(point) != 0]))
        top = np.maximum(np.maximum.reduceat(value, head), -1e300)
        total = np.add.reduceat(np.exp(value - np.repeat(top, np.diff(np.append(head, b - a)))), head)
        with np.errstate(divide="ignore"):
            out[point[head]] = top + np.log(total)
    return out


def word_lattices(words: pa.Array, vocabulary: Pieces, log_weights: np.ndarray,
                  counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of each word (not empty) and, given how often each word occurs, the
    expected occurrences of each piece."""
    scores, expected = np.zeros(len(words)), np.zeros(len(log_weights))
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    order = np.argsort(sizes, kind="stable")  # words of like length share their steps
    for lot in np.array_split(order, -(-len(order) // WORDS_AT_ONCE)) if len(order) else ():
        size = sizes[lot]
        data = np.frombuffer("".join(words.take(pa.array(lot)).to_pylist()).encode(), np.uint8)
        bounds = offsets_of(size)
        start, end, piece = vocabulary.edges(data, bounds)
        # Each word has a point before every byte and one after the last.
        word = owners(bounds)[start]
        points = (start + word, end + word)
        begin, stop = bounds[:-1] + np.arange(len(lot)), bounds[1:] + np.arange(len(lot))
        weights = log_weights[piece]
        ahead = _sum_paths(points, end - bounds[word], stop[-1] + 1, begin, 1, weights)
        scores[lot] = ahead[stop]
        if counts is not None:
            behind = _sum_paths(points, bounds[word + 1] - start, stop[-1] + 1, stop, 0, weights)
            share = np.exp(ahead[points[0]] + weights + behind[points[1]] - ahead[stop][word])
            expected += np.bincount(piece, share * counts[lot][word], len(expected))
    return scores, expected


def _kinds(train: DataFrame, most: int) -> list[str]:
    """The most frequent kinds of training texts; all others count as one more."""
    return [r[0] for r in train.where(F.col("kind").isNotNull()).groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(most).collect()]


def _slices(docs: DataFrame, kinds: list[str], groups: int) -> DataFrame:
    """The words of each slice of texts, dealt into ``groups`` by their hash.

    Rows with a ``part`` have its distinct ``words``, joined by spaces, and how often each occurs in
    the training texts of every kind (``n``). The one without lists the slice's texts: their ids and
    lengths in words, the training texts of every kind (``n``), how often each word occurs (``uses``),
    and the place in the slice of the text of every occurrence, by word (``texts``).
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for part in slices(batches, max_bytes=LISTED_BYTES):
            words, offsets = space_words(part.column("text"), lower=True)
            coded = pc.dictionary_encode(words)
            size, doc = len(coded.dictionary), owners(offsets)
            group = np.fromiter(map(xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, size) % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            place = np.empty(size, np.int64)
            place[order] = np.arange(size)
            codes = place[coded.indices.to_numpy()]
            train = part.column("train").to_numpy(zero_copy_only=False)
            kind = pc.fill_null(pc.index_in(part.column("kind"), pa.array(kinds, pa.string())), len(kinds)).to_numpy()
            kind = np.where(train, kind, -1)
            n = np.stack([np.bincount(codes[kind[doc] == k], minlength=size) for k in range(len(kinds) + 1)]).astype("<u4")
            found, first = np.unique(group[order], return_index=True)
            bounds = np.append(first, size)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), coded.dictionary.take(pa.array(order)))
            rows = [{"slice": name, "part": int(g), "words": w, "n": n[:, a:b].tobytes()}
                    for g, w, a, b in zip(found, pc.binary_join(lists, " ").to_pylist(), bounds, bounds[1:])]
            rows.append({
                "slice": name, "doc_ids": part.column("doc_id").to_pylist(), "n_words": np.diff(offsets).tolist(),
                "n": np.array([np.count_nonzero(kind == k) for k in range(len(kinds) + 1)], "<u4").tobytes(),
                "uses": np.bincount(codes, minlength=size).astype("<u4").tobytes(),
                "texts": doc[np.argsort(codes, kind="stable")].astype("<u2").tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            name += 1

    schema = pa.schema([("slice", pa.int64()), ("part", pa.int64()), ("words", pa.string()), ("n", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_words", pa.list_(pa.int64())), ("uses", pa.binary()), ("texts", pa.binary())])
    return docs.mapInArrow(run, "slice long, part long, words string, n binary, doc_ids array<long>, n_words array<long>, "
                                "uses binary, texts binary")


def _merged(slices: DataFrame, kinds: int) -> DataFrame:
    """A row per part: its distinct ``words`` with their training counts by kind (``n``), and which of
    them, in order, each of its ``slices`` has (``sizes`` of them in ``codes``)."""
    def merge(table: pa.Table) -> pa.Table:
        words, offsets = space_words(table["words"].combine_chunks())
        coded = pc.dictionary_encode(words)
        codes, n = coded.indices.to_numpy(), _side_by_side(table["n"], kinds, "<u4")
        total = np.stack([np.bincount(codes, row, len(coded.dictionary)) for row in n]).astype("<i8")
        whole = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
        return pa.table({"part": table["part"][:1], "words": pc.binary_join(whole, " "), "n": pa.array([total.tobytes()]),
                         "slices": pa.array([table["slice"].to_pylist()]), "sizes": pa.array([np.diff(offsets).tolist()]),
                         "codes": pa.array([codes.astype("<u4").tobytes()])})

    return slices.where("part is not null").select("slice", "part", "words", "n").groupBy("part").applyInArrow(
        merge, "part long, words string, n binary, slices array<long>, sizes array<long>, codes binary")


def _side_by_side(column: pa.ChunkedArray | pa.Array, rows: int, kind: str) -> np.ndarray:
    """Matrices of ``rows`` rows, stored as bytes, next to one another."""
    return np.concatenate([np.frombuffer(b, kind).reshape(rows, -1) for b in column.to_pylist()], axis=1)


def _tallies(words: DataFrame, kinds: int) -> np.ndarray:
    """For each kind, and all together: words seen once, twice, three, four and more times, and occurrences."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            n = _side_by_side(part.column("n"), kinds, "<i8")
            n = np.vstack([n, n.sum(axis=0)])
            seen = [np.count_nonzero(n == k, axis=1) for k in range(1, 5)] + [np.count_nonzero(n > 4, axis=1), n.sum(axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(kinds + 1)), *map(pa.array, seen)], names=["kind", *names])

    names = ["once", "twice", "thrice", "four", "more", "total"]
    rows = words.select("n").mapInArrow(run, "kind long, " + ", ".join(f"{c} long" for c in names))
    rows = rows.groupBy("kind").agg(*(F.sum(c).alias(c) for c in names)).orderBy("kind").toPandas()
    return rows[names].to_numpy(np.float64) if len(rows) else np.zeros((kinds + 1, len(names)))


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What to take off words seen once, twice and more often, from how many words are seen how often."""
    once, twice, thrice, four = seen[:4] + 1.0
    share = once / (once + 2 * twice)
    found = np.array([0.0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice])
    return np.clip(found, [0.0, 0.1, 0.2, 0.3], [0.0, 0.9, 1.8, 2.7])


def _fit(words: DataFrame, kinds: int, path: str, discounts: np.ndarray, rounds: int) -> np.ndarray:
    """Log probabilities of the pieces, fitted to all distinct training words."""
    weights = -np.log(pieces(path).rank + 50.0)
    weights -= np.log(np.exp(weights).sum())
    for _ in range(rounds):
        def expect(batches: Iterable[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(weights))
            for part in batches:
                n = _side_by_side(part.column("n"), kinds, "<i8").sum(axis=0)
                trained = space_words(part.column("words")).words.filter(pa.array(n > 0))
                total += word_lattices(trained, pieces(path), weights, discounts[np.minimum(n[n > 0], 3)])[1]
            piece = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(total[piece])], names=["piece", "n"])

        rows = words.select("words", "n").mapInArrow(expect, "piece long, n double")
        rows = rows.groupBy("piece").agg(F.sum("n").alias("n")).toPandas()  # a row per piece at most
        expected = np.full(len(weights), 0.01)
        expected[rows["piece"].to_numpy(np.int64)] += rows["n"].to_numpy(np.float64)
        weights = np.log(expected / expected.sum())
    return weights


def _texts_by_kind(listed: DataFrame, kinds: int) -> np.ndarray:
    """Training texts of each kind."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            n = np.frombuffer(b"".join(part.column("n").to_pylist()), "<u4").reshape(-1, kinds).sum(axis=0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(kinds)), pa.array(n)], names=["kind", "n"])

    rows = listed.select("n").mapInArrow(run, "kind long, n long").groupBy("kind").agg(F.sum("n")).orderBy("kind").collect()
    return np.array([r[1] for r in rows] or [0] * kinds, np.float64)


def score_texts(docs: DataFrame, tokenizer: str, train: Column, kind: Column | None = None, rounds: int = 2,
                concentration: float = 1500.0, most_kinds: int = 7) -> DataFrame:
    """The log10 probability of every text, learned from the rows where ``train`` holds.

    Words lie between ASCII white space, with A-Z in lower case; each text ends with an end mark,
    which counts as a token. ``kind`` groups the training texts: the ``most_kinds`` most frequent kinds
    are told apart and all others count as one more. It is not looked at when a text is scored. ``concentration`` is the weight, in words, of the corpus against the text itself.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``score``, ``base_score``: the same under add-one smoothed token counts, and ``lattice_score``:
    the same if every word is spelled by pieces, whether it was seen or not. NULL texts are empty. Rows with equal or NULL ids are scored each for itself. Other columns are ignored.
    Without training texts every word is spelled by the vocabulary's own order.
    """
    spark, work = docs.sparkSession, fresh_dir(docs.sparkSession, "lattice")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(train, F.lit(False)).alias("train"),
                       (F.lit(None) if kind is None else kind).cast("string").alias("kind"))
    kinds = _kinds(docs.where("train"), most_kinds) if kind is not None else []
    every = len(kinds) + 1
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    _slices(docs, kinds, size // GROUP_BYTES + 1).write.parquet(f"{work}/slices")
    parts = spark.read.parquet(f"{work}/slices")
    _merged(parts, every).write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")

    tallies = _tallies(words, every)
    discounts = _discounts(tallies[-1])
    weights = _fit(words, every, tokenizer, discounts, rounds)
    in_kind, taken = tallies[:-1, 5], tallies[:-1, :5] @ discounts[[1, 2, 3, 3, 3]]
    listed = parts.where("part is null")
    texts = _texts_by_kind(listed, every)
    train_texts, train_tokens = int(texts.sum()), int(in_kind.sum() + texts.sum())
    distinct = int(tallies[-1, :5].sum()) + (train_texts > 0)
    spelled = np.where(in_kind > 0, taken / np.maximum(in_kind, 1), 1.0)
    of_kind = np.log((texts + 0.5) / (texts + 0.5).sum())
    end = (train_texts + 0.5) / (train_tokens + 1.0)

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each slice's words of a part: their counts by kind, and log probability by pieces."""
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            log_p = word_lattices(space_words(pa.array([row["words"]])).words, pieces(tokenizer), weights)[0].astype("<f4")
            n, codes = np.frombuffer(row["n"], "<i8").reshape(every, -1), np.frombuffer(row["codes"], "<u4")
            bounds = offsets_of(np.array(row["sizes"], np.int64))
            for name, a, b in zip(row["slices"], bounds, bounds[1:]):
                yield pa.RecordBatch.from_pylist([{
                    "slice": name, "part": row["part"], "n": n[:, codes[a:b]].tobytes(), "spelling": log_p[codes[a:b]].tobytes()}], schema=spelt)

    spelt = pa.schema([("slice", pa.int64()), ("part", pa.int64()), ("n", pa.binary()), ("spelling", pa.binary())])
    found = words.mapInArrow(spell, "slice long, part long, n binary, spelling binary")

    def total_up(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")  # the row that lists the texts comes last
        rows, listed = table.slice(0, len(table) - 1), table.slice(len(table) - 1).to_pylist()[0]
        n_words = np.array(listed["n_words"], np.int64)
        uses, text = np.frombuffer(listed["uses"], "<u4"), np.frombuffer(listed["texts"], "<u2").astype(np.int64)
        sum_up = lambda values: np.bincount(text, np.repeat(values, uses), len(n_words))
        n, spelling = np.zeros((every, 0), np.int64), np.zeros(0)
        if len(rows):
            n, spelling = _side_by_side(rows["n"], every, "<i8"), _side_by_side(rows["spelling"], 1, "<f4")[0].astype(np.float64)
        known = n.sum(axis=0)
        # How often the word has already occurred in the text.
        word = np.repeat(np.arange(len(uses)), uses)
        fresh = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(word) != 0)])[:len(text)])
        again = np.arange(len(text)) - np.repeat(fresh, np.diff(np.append(fresh, len(text))))
        later = np.flatnonzero(again)
        scores = np.empty((every, len(n_words)))
        for k in range(every):
            with np.errstate(divide="ignore"):
                whole = np.log((n[k] - discounts[np.minimum(n[k], 3)]) / max(in_kind[k], 1))
            # Long words are too unlikely for plain numbers; beside an earlier occurrence that makes no difference.
            log_p = (np.log(concentration) + np.logaddexp(whole, np.log(spelled[k]) + spelling))[word]
            log_p[later] = np.log(np.exp(log_p[later]) + again[later])
            scores[k] = of_kind[k] + np.bincount(text, log_p, len(n_words))
        top = scores.max(axis=0)
        drawn = np.concatenate([[0.0], np.cumsum(np.log(concentration + np.arange(n_words.max(initial=0))))])[n_words]
        score = top + np.log(np.exp(scores - top).sum(axis=0)) - drawn + n_words * np.log1p(-end) + np.log(end)
        base = sum_up(np.log10(known + 1.0)) + np.log10(train_texts + 1.0) - (n_words + 1) * np.log10(train_tokens + distinct + 1.0)
        return pa.table({
            "doc_id": pa.array(listed["doc_ids"], pa.int64()), "n_tokens": n_words + 1,
            "n_known": sum_up(known > 0).astype(np.int64) + (train_texts > 0), "train_tokens": np.full(len(n_words), train_tokens),
            "base_score": base, "score": score / np.log(10.0),
            "lattice_score": (sum_up(spelling) + n_words * np.log1p(-end) + np.log(end)) / np.log(10.0)})

    both = listed.select("slice", "part", "doc_ids", "n_words", "uses", "texts").unionByName(found, allowMissingColumns=True)
    return both.groupBy("slice").applyInArrow(
        total_up, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, lattice_score double")
