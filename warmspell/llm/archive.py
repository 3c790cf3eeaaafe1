"""A compact, checksummed store of token ids: entropy-coded blocks that decode in parallel.

An archive is a folder of two Parquet tables:

- ``table``: ``token``, ``freq``: the one frequency table that all blocks share. Frequencies are
  at least 1 and sum to a power of two.
- ``blocks``: ``part``, ``start``: place in the order of documents, as the part and the tokens
  before the block in it; ``tokens``: tokens in the block; ``doc_ids``, ``doc_tokens``: its
  documents and their token counts; ``payload``: the coded ids; ``crc32``: its checksum.

A payload holds little-endian numbers: tokens, lanes and steps between checkpoints (32 bits
each); then for each checkpoint its word position (32 bits) and the state of every lane (64
bits); then the words (32 bits). Token ``i`` is coded in lane ``i % lanes`` at step ``i // lanes``.
Decoding may begin at any checkpoint.

Coding is a range variant of asymmetric numeral systems with 64-bit states that shed and take
up 32-bit words. Lanes are interleaved, so one array operation codes a token of each.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmspell.llm.text import offsets_of, slices
from warmspell.llm.token_ids import encoder
from warmspell.session import fresh_dir

LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
HEAD = struct.Struct("<III")


class FrequencyTable:
    """Token frequencies scaled to sum to ``2 ** bits``, with lookups for coding."""

    def __init__(self, tokens: np.ndarray, freqs: np.ndarray):
        order = np.argsort(tokens)
        self.tokens, self.freqs = tokens[order].astype(np.uint32), freqs[order].astype(np.uint64)
        self.starts = offsets_of(self.freqs)[:-1].astype(np.uint64)
        total = int(self.freqs.sum())
        self.bits = np.uint64(max(total, 1).bit_length() - 1)
        if total != 1 << int(self.bits):
            raise ValueError("frequencies must sum to a power of two")
        self.slot = np.repeat(np.arange(len(tokens), dtype=np.uint32), self.freqs.astype(np.int64))
        self.index = np.zeros(int(self.tokens.max(initial=0)) + 1, dtype=np.uint32)
        self.index[self.tokens] = np.arange(len(tokens), dtype=np.uint32)

    @classmethod
    def scaled(cls, tokens: np.ndarray, counts: np.ndarray, bits: int = 18) -> FrequencyTable:
        """Scale counts; every token that occurs keeps a frequency of at least 1."""
        bits = max(bits, 2 + len(tokens).bit_length())
        freqs = np.maximum(1, counts.astype(np.float64) * (1 << bits) // max(counts.sum(), 1)).astype(np.int64)
        while (gap := (1 << bits) - int(freqs.sum())) and len(freqs):
            if gap > 0:
                freqs[np.argmax(counts)] += gap
            else:
                largest = np.argsort(-freqs)[:min(-gap, np.count_nonzero(freqs > 1))]
                freqs[largest] -= 1
        return cls(tokens, freqs if len(freqs) else np.array([], np.int64)) if len(tokens) else cls(np.array([0]), np.array([1]))


def encode_block(ids: np.ndarray, table: FrequencyTable, lanes: int = 2048, interval: int = 256) -> bytes:
    """Code ids that all have a frequency; see the module's notes for the layout."""
    lanes = max(1, min(lanes, len(ids)))
    symbols = table.index[ids]
    state, words, marks = np.full(lanes, LOW), [], []
    steps = -(-len(ids) // lanes)
    shift = np.uint64(63) - table.bits
    for step in range(steps - 1, -1, -1):
        now = symbols[step * lanes:(step + 1) * lanes]
        freq, x = table.freqs[now], state[:len(now)]
        # At the full frequency the limit is 2 ** 63, which no state reaches.
        full = x >= (freq << shift)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> WORD, x)
        high = x // freq
        state[:len(now)] = (high << table.bits) + (x - high * freq) + table.starts[now]
        if step % interval == 0:
            marks.append((len(words), state.copy()))
    words.reverse()
    before = offsets_of(np.array([len(w) for w in words], dtype=np.int64))
    marks = [struct.pack("<I", before[len(words) - done]) + lane.astype("<u8").tobytes() for done, lane in reversed(marks)]
    return b"".join([HEAD.pack(len(ids), lanes, interval), *marks, *(w.astype("<u4").tobytes() for w in words)])


def decode_block(payload: bytes, table: FrequencyTable, checkpoint: int = 0) -> np.ndarray:
    """The ids of a block from a checkpoint on; checkpoint 0 is its beginning."""
    count, lanes, interval = HEAD.unpack_from(payload)
    steps = -(-count // lanes)
    size = 4 + 8 * lanes
    words = np.frombuffer(payload, "<u4", offset=HEAD.size + -(-steps // interval) * size)
    at = HEAD.size + checkpoint * size
    position = struct.unpack_from("<I", payload, at)[0] if count else 0
    state = np.frombuffer(payload, "<u8", lanes if count else 0, offset=at + 4 if count else 0).astype(np.uint64)
    first = checkpoint * interval * lanes
    out, low_bits = np.empty(max(0, count - first), dtype=np.uint32), (np.uint64(1) << table.bits) - np.uint64(1)
    for done in range(0, len(out), lanes):
        x = state[:len(out) - done]
        slot = x & low_bits
        symbol = table.slot[slot]
        out[done:done + len(x)] = symbol
        x = table.freqs[symbol] * (x >> table.bits) + slot - table.starts[symbol]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD) | words[position:position + len(low)]
        position += len(low)
        state[:len(x)] = x
    return table.tokens[out]


def _tokenised(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id`` and its ids, in two bytes each where the vocabulary allows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype("<u2" if max(encoder(tokenizer).size, end_id + 1) <= 1 << 16 else "<u4")
        for part in slices(batches, max_bytes=12 << 20):  # the more, the fewer words are encoded twice
            ids, bounds = encoder(tokenizer).encode(part.column("text"), end_id)
            blobs = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                None, pa.py_buffer((bounds * kind.itemsize).astype(np.int32)), pa.py_buffer(ids.astype(kind))])
            width = pa.array(np.full(part.num_rows, kind.itemsize, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), width, blobs], names=["doc_id", "width", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, width int, ids binary")


def _ids_of(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some tokenised rows, and the number in each row."""
    width = part.column("width")[0].as_py()
    sizes = pc.binary_length(part.column("ids")).to_numpy() // width
    return np.frombuffer(b"".join(part.column("ids").to_pylist()), f"<u{width}"), sizes.astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each token in a task's rows."""
    total = np.zeros(0, dtype=np.int64)
    for part in slices(batches, "ids"):
        found = np.bincount(_ids_of(part)[0])
        if len(found) > len(total):
            total, found = found, total
        total[:len(found)] += found
    tokens = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(total[tokens])], names=["token", "n"])


def write_archive(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, block_bytes: int = 2 << 20) -> None:
    """Store the token ids of every document, in ascending order of ``doc_id``, in a new folder.

    Documents are tokenised once, into a table in the shared work folder; from it come the
    frequencies and then the blocks, each of about ``block_bytes`` of ids or one longer
    document. NULL text counts as empty; each document ends with ``end_id``. Rows with a NULL
    ``doc_id`` come first, and rows with equal ones lie next to each other. Other columns are
    ignored. An empty table gives an archive with no blocks.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "token_ids")
    _tokenised(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(work)
    tokenised = spark.read.parquet(work)
    counts = tokenised.select("width", "ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()  # a row per entry of the vocabulary at most
    table = FrequencyTable.scaled(counts["token"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))
    spark.createDataFrame(pa.table({"token": table.tokens.astype(np.int64), "freq": table.freqs.astype(np.int64)})
                          ).coalesce(1).write.parquet(f"{path}/table")
    tokens, freqs = table.tokens, table.freqs

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, start = FrequencyTable(tokens, freqs), 0
        for part in slices(batches, "ids", block_bytes):
            ids, sizes = _ids_of(part)
            payload = encode_block(ids, table)
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "start": start, "tokens": len(ids), "doc_ids": part.column("doc_id").to_pylist(),
                "doc_tokens": sizes.tolist(), "payload": payload, "crc32": zlib.crc32(payload)}], schema=blocks)
            start += len(ids)

    blocks = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("doc_tokens", pa.list_(pa.int64())), ("payload", pa.binary()), ("crc32", pa.int64())])
    (tokenised.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        run, "part int, start long, tokens long, doc_ids array<long>, doc_tokens array<long>, payload binary, crc32 long")
        .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Decode an archive: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    its ``ids`` (little-endian unsigned 32-bit integers). A damaged block raises ``ValueError``."""
    table = spark.read.parquet(f"{path}/table").toPandas()  # a row per entry of the vocabulary at most
    tokens, freqs = table["token"].to_numpy(), table["freq"].to_numpy()
    blocks = spark.read.parquet(f"{path}/blocks")
    # A row per part, of which there are as many as tasks that wrote.
    sizes = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").toPandas()
    base = dict(zip(sizes["part"], offsets_of(sizes["tokens"].to_numpy(np.int64)).tolist()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(tokens, freqs)
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            if zlib.crc32(row["payload"]) != row["crc32"]:
                raise ValueError(f"the block at {row['start']} of part {row['part']} is damaged")
            ids = decode_block(row["payload"], table)
            bounds = offsets_of(np.array(row["doc_tokens"], dtype=np.int64))
            blobs = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
                None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(bounds[:-1] + base[row["part"]] + row["start"]), pa.array(np.diff(bounds)), blobs],
                names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
