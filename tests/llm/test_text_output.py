"""Chat formatting, benchmark passages, packing, the token archive and the pipeline."""

import glob
import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from texts import EXTRA, SCHEMA, invented_texts, leaks, rows_of, sha256, table

import corpus_pipeline
from warmspell.llm import benchmark
from warmspell.llm.archive import FrequencyTable, decode_block, encode_block, read_archive, write_archive
from warmspell.llm.benchmark import find_passages
from warmspell.llm.chat import END, START, format_conversations, read_turns, root_to_leaf_paths
from warmspell.llm.packing import assign, pack
from warmspell.llm.queries import conversation_digests
from warmspell.llm.token_ids import TextEncoder
from warmspell.session import work_root


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    return rows_of(invented_texts())


def encoded(tokenizer, rows) -> dict[int, list[int]]:
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    return {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows}


def test_conversations_read_back(spark):
    # Made-up turns that imitate the template's control strings.
    draw = random.Random(2)
    parts = [START, END, "<|", "<||", "|>", "<", "|", "\n", "$1", "\\", "assistant", "héllo", "🙂", ""]
    turns = [(c, t, draw.choice(("user", "assistant", "<|im_end|>\n")), "".join(draw.choice(parts) for _ in range(8)) or None)
             for c in range(12) for t in range(draw.randrange(1, 9))]
    draw.shuffle(turns)
    got = conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    by_id = defaultdict(list)
    for c, t, role, text in sorted(turns, key=lambda x: x[:2]):
        by_id[c].append((role, text or ""))
    learned = {c: "".join(t for r, t in said if r == "assistant") for c, said in by_id.items()}
    assert {(r.conv_id, r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == {
        (c, len(said), sha256("".join(f"{r}\n{t}\n" for r, t in said)), len(learned[c]), sha256(learned[c])) for c, said in by_id.items()}


MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_best_branches_of_a_reply_tree(spark):
    messages = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "good", 0.9), (1, 3, 1, "assistant", "bad", 0.1),
                (1, 4, 2, "user", "more", 0.5), (1, 5, 2, "user", "thanks", 0.5), (2, 1, None, None, None, None), (2, 7, 99, "user", "lost", 1.0)]
    got = format_conversations(spark.createDataFrame(messages, MESSAGES), branches=2)
    got = got.withColumn("turns", read_turns(F.col("formatted"))).orderBy("tree_id", "rank").collect()
    assert [(r.tree_id, r.leaf_id, r.rank, [t.text for t in r.turns]) for r in got] == [
        (1, 4, 1, ["q", "good", "more"]), (1, 5, 2, ["q", "good", "thanks"]), (2, 7, 1, ["lost"]), (2, 1, 2, [""])]


def test_paths_of_random_trees(spark):
    draw = random.Random(4)
    messages = [(t, m, draw.randrange(m) if m else None, "user", "x", 0.0) for t in range(5) for m in range(40)]
    parent = {(t, m): p for t, m, p, *_ in messages}
    want = set()
    for t, leaf in parent.keys() - {(t, p) for (t, _), p in parent.items()}:
        m, height = leaf, 0
        while m is not None:
            want.add((t, leaf, m, height))
            m, height = parent[t, m], height + 1
    assert {tuple(r) for r in root_to_leaf_paths(spark.createDataFrame(messages, MESSAGES)).select("tree_id", "leaf_id", "message_id", "height").collect()} == want


def test_replies_in_a_circle(spark):
    circle = [(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0)]
    assert root_to_leaf_paths(spark.createDataFrame(circle, MESSAGES)).collect() == []
    with pytest.raises(ValueError, match="circle"):
        root_to_leaf_paths(spark.createDataFrame([*circle, (1, 3, 1, "user", "c", 0.0)], MESSAGES))


@pytest.mark.parametrize("windows_per_pass", [250_000, 20])
def test_benchmark_passages(spark, rows, windows_per_pass):
    words = next(t for _, t, *_ in rows if t and len(t) > 5000).split()
    items = [(9, " ".join(words[100:130])), (10, " ".join(words[125:150]).upper()), (2, " ".join(words[300:304])), (3, None), (4, ""), (5, "end"),
             (6, "word " * 12), (7, "never said before in any of these texts at all, not even once")]
    found = find_passages(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"), windows_per_pass=windows_per_pass)
    got = {(r.doc_id, r.n_words, len(r.hit_words), len(r["items"]), sha256(",".join(r["items"])), bool(r.hit_words)) for r in found.collect()}
    assert got == leaks(rows, items)


def test_benchmark_lots_are_written_one_by_one(spark, rows, monkeypatch):
    root, written = f"{work_root(spark).removeprefix('file:')}/warmspell", []
    count = lambda: len(glob.glob(f"{root}/*/*/_SUCCESS"))
    search, before = benchmark._search, count()
    monkeypatch.setattr(benchmark, "_search", lambda *args: written.append(count() - before) or search(*args))
    items = [(n, f"passage {n} " * 20) for n in range(3)]
    find_passages(table(spark, rows[:5]), spark.createDataFrame(items, "item_id long, text string").coalesce(1), windows_per_pass=20)
    assert written == [0, 1, 2, 3]  # the last lot is empty


def test_encoding_many_texts_needs_little_beyond_their_ids(tokenizer):
    encoder = TextEncoder(tokenizer)
    texts = ["warm spell, cold spell. " * 400, None, ""] * 800
    alone = [encoder.encode(pa.array([t], pa.string()), 1)[0] for t in texts[:3]]
    tracemalloc.start()
    ids, bounds = encoder.encode(pa.array(texts, pa.string()), 1)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(ids, np.concatenate(alone * 800))
    assert np.array_equal(np.diff(bounds), [len(a) for a in alone] * 800)
    assert most < 7 * ids.nbytes


def test_sequences_hold_each_token_once(spark, rows, tokenizer):
    pieces = pack(table(spark, rows), tokenizer, capacity=256).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    want = encoded(tokenizer, rows)
    assert of_doc.keys() == want.keys()
    for doc_id, own in of_doc.items():
        own.sort(key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want[doc_id]
        assert [p.start for p in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(want[doc_id])}
    for own in of_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= 256
    tokens = sum(map(len, want.values()))
    assert 256 * len(of_sequence) - tokens < 256 * 5  # the table has five partitions


def test_documents_are_cut_only_if_no_sequence_has_room():
    capacity = 2048
    lengths = np.random.default_rng(1).lognormal(5.5, 1.2, 3000).astype(np.int64) + 1
    pieces = assign(lengths, capacity, 1 / capacity)
    room = np.full(max(p[3] for p in pieces) + 1, capacity)
    for doc, start, length, sequence, _ in pieces:
        left = lengths[doc] - start
        assert length == left or length == capacity or room.max() < left
        room[sequence] -= length
    assert room.min() >= 0


def test_archive_round_trip(spark, rows, tokenizer, scratch):
    write_archive(table(spark, rows), tokenizer, f"{scratch}/archive", block_bytes=3000)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_archive(spark, f"{scratch}/archive").collect()}
    start = 0
    want = encoded(tokenizer, rows)
    for doc_id in sorted(want):
        assert got[doc_id] == (start, want[doc_id])
        start += len(want[doc_id])


@pytest.mark.parametrize("size", [0, 1, 7, 1000, 70_000])
def test_blocks_decode_from_any_checkpoint(size):
    draw = np.random.default_rng(size)
    ids = (draw.zipf(1.3, size) % 5000).astype(np.uint32)
    tokens, counts = np.unique(ids, return_counts=True)
    frequencies = FrequencyTable.scaled(tokens, counts)
    block = encode_block(ids, frequencies, lanes=8, interval=16)
    for checkpoint in range(-(-size // (8 * 16))):
        assert (decode_block(block, frequencies, checkpoint) == ids[checkpoint * 8 * 16:]).all()
    if size == 70_000:
        assert len(block) < ids.nbytes / 2


def test_damaged_block_is_refused(spark, rows, tokenizer, scratch):
    write_archive(table(spark, rows[:20]), tokenizer, f"{scratch}/whole")
    damaged = spark.read.parquet(f"{scratch}/whole/blocks").withColumn("crc32", F.col("crc32") + 1)
    damaged.write.parquet(f"{scratch}/damaged/blocks")
    spark.read.parquet(f"{scratch}/whole/table").write.parquet(f"{scratch}/damaged/table")
    with pytest.raises(Exception, match="damaged"):
        read_archive(spark, f"{scratch}/damaged").collect()


def test_empty_tables(spark, tokenizer, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert pack(none, tokenizer).collect() == []
    assert find_passages(none, spark.createDataFrame([(1, "a")], "item_id long, text string")).collect() == []
    write_archive(none, tokenizer, f"{scratch}/archive")
    assert read_archive(spark, f"{scratch}/archive").collect() == []
    assert format_conversations(spark.createDataFrame([], MESSAGES)).collect() == []


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline(spark, rows, scratch, empty):
    leaked = " ".join(f"answer{i}" for i in range(12))
    # Made-up rows without an id or with a repeated one: copies, near copies, leaks and clean texts.
    odd = [(10_000, leaked), (None, None), (None, "no id"), (None, f"so {leaked}"), (None, "Told In Capitals"), (None, "told in capitals"),
           (20_000, "said twice"), (20_000, "said twice"), (20_000, "said  twice"), (20_000, "another text"), (20_000, f"then {leaked}")]
    given = [] if empty else [*rows, *((i, t, *[None] * 3, *EXTRA) for i, t in odd)]
    table(spark, given).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(rows[0][0], 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    kept = docs.collect()
    left = {r.doc_id: r.text for r in kept}
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(left)
    assert 10_000 not in left
    assert bool(left) != empty
    if not empty:
        assert sorted(" ".join(r.text.lower().split()) for r in kept if r.doc_id in (None, 20_000)) == [
            "another text", "no id", "said twice", "told in capitals"]
