"""Token counts of whole texts, without their token ids.

A tokenizer cuts a text into pre-tokens (a word with the space before it, a number, a run of
marks) and each pre-token into tokens on its own. So a text's token count is the sum, over its
distinct pre-tokens, of how often each occurs times its number of tokens:

1. texts are read in slices of bounded size; each slice lists its distinct pre-tokens and how
   often every document has each of them, dealt into parts by the pre-token's hash;
2. all lists of a part meet in one task, which counts the tokens of each distinct pre-token once
   and joins the counts to the documents' frequencies;
3. the sums of all parts are added up for each document.

What travels are lists of distinct pre-tokens and packed frequencies. A word that every document
has is listed once for each slice.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from warmspell.llm.text import as_strings, gather_runs, offsets_of, owners, slices

# Bytes of text whose pre-tokens are listed together.
LISTED_BYTES = 8 << 20
# Strings whose pre-tokens a process keeps for later slices; then it starts afresh.
REMEMBERED = 120_000
# Distinct pre-tokens whose counts a task keeps; a part of usual size has fewer.
COUNTED = 1_000_000
# First bytes of white space beyond ASCII: U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000.
WIDE_SPACE = (0xC2, 0xE1, 0xE2, 0xE3)


class PreTokenizer:
    """The pre-tokens of texts, exactly as a tokenizer file's own steps make them.

    Under byte-level rules no pre-token reaches across a space and the character after it, so texts
    are first cut there and each distinct part is handled once. Parts that hold one of the file's
    added tokens (such as an end mark) are encoded whole. Under other rules a text is one part.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(self.tokenizer.to_str())
        added, before = rules["added_tokens"], rules["pre_tokenizer"] or {}
        names = [t["content"] for t in added]
        plain = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
                 and not rules["normalizer"] and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
                 and not any(" " in name for name in names))
        self.added = "|".join(map(re.escape, names))
        self.cut_before = np.zeros(256, dtype=bool)
        if plain:
            self.cut_before[[*range(0x21, 0x7F), *range(0xC2, 0xF5)]] = True
            self.cut_before[[*WIDE_SPACE, *(name.encode()[0] for name in names)]] = False
        self.known: dict[str, list[str]] = {}

    def parts(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Consecutive parts of all texts, and each text's bounds in them."""
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        first = np.zeros(len(data) + 1, dtype=bool)
        first[:-2] = (data[:-1] == 0x20) & self.cut_before[data[1:]]
        full = np.diff(bounds) > 0
        first[bounds[1:][full] - 1] = False  # the next byte is another text's
        first[bounds[:-1][full]] = True
        first[-1] = True
        starts = np.flatnonzero(first).astype(np.int32)
        found = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        return found, np.searchsorted(starts, bounds)

    def split(self, part: str) -> list[str]:
        found = self.known.get(part)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            text = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
            before = self.tokenizer.pre_tokenizer
            found = [p for p, _ in before.pre_tokenize_str(text)] if before else [text]
            found = self.known[part] = [p for p in found if p]
        return found

    def n_tokens(self, pre_token: str) -> int:
        return len(self.tokenizer.model.tokenize(pre_token))

    def frequencies(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pre-tokens; for each text and each of its pre-tokens: the text's number, the
        pre-token's and how often it occurs; and for each text the tokens of parts encoded whole."""
        parts, bounds = self.parts(texts)
        coded = pc.dictionary_encode(parts)
        distinct, codes, text = coded.dictionary, coded.indices.to_numpy(), owners(bounds)
        strings = distinct.to_pylist()
        whole = np.zeros(len(strings), dtype=np.int64)
        if self.added:
            for i in np.flatnonzero(pc.match_substring_regex(distinct, self.added).to_numpy(zero_copy_only=False)):
                whole[i] = len(self.tokenizer.encode(strings[i], add_special_tokens=False).ids)
                strings[i] = ""
        runs = [self.split(s) if s else [] for s in strings]
        sizes = np.fromiter(map(len, runs), dtype=np.int64, count=len(runs))
        made = pc.dictionary_encode(pa.array([p for run in runs for p in run], pa.string()))
        pre = made.indices.to_numpy()[gather_runs(offsets_of(sizes)[:-1][codes], sizes[codes])]
        n = max(1, len(made.dictionary))
        pairs, counts = np.unique(np.repeat(text, sizes[codes]) * n + pre, return_counts=True)
        spelled = np.bincount(text, weights=whole[codes], minlength=len(texts)).astype(np.int64)
        return made.dictionary, pairs // n, pairs % n, counts, spelled


@lru_cache(maxsize=2)
def pre_tokenizer(path: str) -> PreTokenizer:
    """The pre-tokenizer of a file, loaded once per Python process."""
    return PreTokenizer(path)


def _packed(values: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, all lowest bytes first: the rest is mostly zeros and compresses away."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


# Rows with ``doc_ids`` describe a slice's texts, with the tokens of parts encoded whole. The others
# hold a part's pre-tokens, end to end and with their sizes in bytes, and packed frequencies: texts by
# their place in the slice, pre-tokens by theirs in the row, and counts.
LISTS = pa.schema([("slice", pa.int64()), ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64())),
                   ("spelled", pa.list_(pa.int64())), ("pre_tokens", pa.binary()), ("sizes", pa.binary()), ("texts", pa.binary()),
                   ("places", pa.binary()), ("counts", pa.binary())])
LISTS_DDL = ("slice long, part int, doc_ids array<long>, n_bytes array<long>, spelled array<long>, pre_tokens binary, sizes binary, "
             "texts binary, places binary, counts binary")


def list_pre_tokens(docs: DataFrame, tokenizer: str, parts: int) -> DataFrame:
    """Each slice's distinct pre-tokens and how often its documents have them, in ``parts`` rows at most."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 33
        for batch in slices(batches, max_bytes=LISTED_BYTES):
            texts = as_strings(batch.column("text"))
            found, text, codes, counts, spelled = pre_tokenizer(tokenizer).frequencies(texts)
            part = np.fromiter(map(xxh64_intdigest, found.to_pylist()), np.uint64, len(found)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            place = np.empty(len(found), np.int64)
            place[order] = np.arange(len(found))
            found, bounds = found.take(pa.array(order)), np.searchsorted(part[order], np.arange(parts + 1))
            entries = np.argsort(part[codes].astype(np.uint32), kind="stable")
            text, place, counts = text[entries], place[codes[entries]], counts[entries]
            cuts = np.searchsorted(part[codes[entries]], np.arange(parts + 1))
            rows = [{"slice": name, "part": name % parts, "doc_ids": batch.column("doc_id"), "spelled": spelled,
                     "n_bytes": pc.binary_length(texts).cast(pa.int64())}]
            for p in np.flatnonzero(np.diff(bounds)):
                own, a, b = found.slice(bounds[p], bounds[p + 1] - bounds[p]), cuts[p], cuts[p + 1]
                rows.append({"slice": name, "part": int(p), "pre_tokens": "".join(own.to_pylist()).encode(),
                             "sizes": _packed(pc.binary_length(own).to_numpy()), "texts": _packed(text[a:b]),
                             "places": _packed(place[a:b] - bounds[p]), "counts": _packed(counts[a:b])})
            yield pa.RecordBatch.from_pylist(rows, schema=LISTS)
            name += 1

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, LISTS_DDL)


def _count_parts(lists: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of each text from the pre-tokens that one task has, each distinct one counted once.

    Rows come by slice, so a slice's sums are added up before they are sent on."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        name, total = None, np.zeros(0, np.int64)

        def send() -> Iterator[pa.RecordBatch]:
            text = np.flatnonzero(total)
            if len(text):
                yield pa.RecordBatch.from_pylist([{"slice": name, "texts": _packed(text), "counts": _packed(total[text])}], schema=LISTS)

        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            if row["doc_ids"] is not None:
                yield pa.RecordBatch.from_pylist([row], schema=LISTS)
                continue
            if row["slice"] != name:
                yield from send()
                name, total = row["slice"], np.zeros(0, np.int64)
            if len(known) >= COUNTED:
                known.clear()
            bounds, sizes = offsets_of(_unpacked(row["sizes"])).tolist(), []
            for a, b in zip(bounds, bounds[1:]):
                word = row["pre_tokens"][a:b]
                n = known.get(word)
                if n is None:
                    n = known[word] = pre_tokenizer(tokenizer).n_tokens(word.decode())
                sizes.append(n)
            tokens = _unpacked(row["counts"]) * np.array(sizes, np.int64)[_unpacked(row["places"])]
            more = np.bincount(_unpacked(row["texts"]), weights=tokens, minlength=len(total)).astype(np.int64)
            more[:len(total)] += total
            total = more
        yield from send()

    return lists.mapInArrow(run, LISTS_DDL)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text under a tokenizer file (.json).

    Counts equal the length of ``Tokenizer.encode(text, add_special_tokens=False)`` without
    truncation or padding; added tokens that occur in a text count as one, as that call has it.
    NULL texts are empty and have no tokens. Rows with equal or NULL ids are counted each for
    itself. Other columns are ignored.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = list_pre_tokens(docs, tokenizer, 4 * partitions)
    counted = _count_parts(lists.repartition(partitions, "part").sortWithinPartitions("slice"), tokenizer)

    def total(rows: pa.Table) -> pa.Table:
        texts = next(row for row in rows.select(["doc_ids", "n_bytes", "spelled"]).to_pylist() if row["doc_ids"] is not None)
        tokens = np.array(texts["spelled"], np.int64)
        for text, counts in zip(rows["texts"].to_pylist(), rows["counts"].to_pylist()):
            if text is not None:
                tokens[_unpacked(text)] += _unpacked(counts)
        return pa.table({"doc_id": pa.array(texts["doc_ids"], pa.int64()), "n_bytes": pa.array(texts["n_bytes"], pa.int64()), "n_tokens": tokens})

    counted = counted.select("slice", "doc_ids", "n_bytes", "spelled", "texts", "counts")
    return counted.groupBy("slice").applyInArrow(total, "doc_id long, n_bytes long, n_tokens long")
