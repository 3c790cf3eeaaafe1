"""Likelihood, toxicity and quality: brute force on small cases, and accuracy on held-out texts."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from texts import LOWER, SCHEMA, invented_texts, rows_of, space_words, table

from warmspell.llm.lattice import Pieces, score_texts, word_lattices
from warmspell.llm.quality import AttentionModel, score_quality
from warmspell.llm.sampling import labelled_sample
from warmspell.llm.toxicity import drop_toxic, learn_toxicity, score_toxicity, segments


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_lattice_sums_over_every_segmentation(tokenizer):
    vocabulary = Pieces(tokenizer)
    weights = -np.log(vocabulary.rank + 50.0)
    words = ["a", "the", "toxic", "élan", "zq9", "aaaa"]

    def ways(data: bytes, start: int) -> float:
        if start == len(data):
            return 1.0
        total = 0.0
        for end in range(start + 1, len(data) + 1):
            node = 0
            for byte in data[start:end]:
                node = vocabulary.child[node, byte] if 0 <= node < vocabulary.inner else -1
            piece = -1 if node < 0 else (vocabulary.at_end if end == len(data) else vocabulary.within)[node]
            if piece >= 0:
                total += math.exp(weights[piece]) * ways(data, end)
        return total

    scores, expected = word_lattices(pa.array(words), vocabulary, weights, np.ones(len(words)))
    assert np.allclose(scores, [math.log(ways(w.encode(), 0)) for w in words])
    assert expected.sum() >= len(words)


def test_token_counts_and_base_score(spark, tokenizer):
    rows = rows_of(invented_texts())
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    got = score_texts(table(spark, rows), tokenizer, F.crc32(F.col("doc_id").cast("string")) % 7 != 2, F.col("lang")).collect()
    tokens = {i: [*space_words((t or "").translate(LOWER)), None] for i, t, *_ in rows}
    counts = Counter(w for i, words in tokens.items() if not held(i) for w in words)
    total = sum(counts.values())
    assert len(got) == len(rows)
    for r in got:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
        assert r.score <= 0
    held_out = [r for r in got if held(r.doc_id)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_single_words_share_the_probability_of_texts_that_short(spark, tokenizer):
    known = [f"w{i}" for i in range(40)]
    rows = rows_of([" ".join(known), *known, ""])
    got = score_texts(table(spark, rows), tokenizer, F.length("text") > 20).collect()
    end = 1.5 / 42  # of a text at any token, as one training text with 41 tokens teaches
    by_size = {n: sum(10 ** r.score for r in got if r.n_tokens == n) for n in (1, 2)}
    assert math.isclose(by_size[1], end)
    assert 0 < by_size[2] < (1 - end) * end


def test_long_unseen_words_get_less_likely_with_length(spark, tokenizer):
    # Made-up texts without spaces.
    texts = {n: "語彙" * n for n in (400, 800, 1600)}
    rows = [(n, t, *[None] * 9) for n, t in {**texts, 1: "a few words to learn from"}.items()]
    got = score_texts(table(spark, rows), tokenizer, F.col("doc_id") == 1).collect()
    score = {r.doc_id: r.score for r in got}
    # By pieces alone, unseen words score alike and seen ones lower.
    assert all(r.lattice_score < r.score if r.doc_id == 1 else math.isclose(r.lattice_score, r.score, rel_tol=0.01) for r in got)
    assert score[400] < -400
    assert math.isclose(score[1600] - score[800], 2 * (score[800] - score[400]), rel_tol=0.01)


def test_best_passages_against_all_runs():
    draw = random.Random(3)
    for _ in range(200):
        scores = np.array([draw.choice((-3.0, -1.0, 0.0, 1.0, 2.0)) for _ in range(draw.randrange(1, 15))])
        found = segments(scores)
        best = max(scores[a:b].sum() for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))
        assert max((s for _, _, s in found), default=0.0) == max(best, 0.0)
        assert all(math.isclose(scores[a:b].sum(), s) for a, b, s in found)
        covered = {i for a, b, _ in found for i in range(a, b)}
        assert {i for i, s in enumerate(scores) if s > 0} <= covered
        assert len(covered) == sum(b - a for a, b, _ in found)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: some hold a passage of invented rude words, others shout and repeat themselves."""
    draw = random.Random(11)
    plain = [f"{a}{b}{c}" for a in "bdfglm" for b in "aeiou" for c in ("n", "rt", "st", "l")]
    rude = ["grumpf", "snarkle", "blorpt", "vexxid"]
    texts, toxic, good = [], [], []
    for _ in range(900):
        words = [draw.choice(plain) for _ in range(draw.randrange(20, 200))]
        toxic.append(draw.random() < 0.2)
        good.append(draw.random() < 0.7)
        if toxic[-1]:
            at = draw.randrange(len(words))
            words[at:at] = [draw.choice(rude + plain[:2]) for _ in range(15)]
        if not good[-1]:
            at = draw.randrange(len(words))
            words[at:at] = ["BUY!!!", "$$$"] * 25
        texts.append(" ".join(words))
    rows = rows_of([*texts, None, "", " "])
    labels = spark.createDataFrame([(r[0], int(g), int(t)) for r, g, t in zip(rows, good, toxic)], "doc_id long, quality int, toxic int")
    return table(spark, rows), labels


def test_held_out_toxicity(spark, labelled):
    docs, labels = labelled
    model = learn_toxicity(docs.where("doc_id % 4 != 0"), labels)
    scored = score_toxicity(docs, model)
    assert scored.count() == docs.count()
    held = scored.where("doc_id % 4 = 0").join(labels, "doc_id").collect()
    right = sum((r.score >= 0.3) == (r.toxic == 1) for r in held)
    assert right >= 0.97 * len(held)
    assert all(r.passages for r in held if r.toxic and r.score > 0.9)
    kept = drop_toxic(docs, model, 0.3)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scored.where("score < 0.3").collect()}


def test_held_out_quality(spark, labelled):
    docs, labels = labelled
    scored = score_quality(docs, labels, docs.where("doc_id % 4 != 0"))
    assert scored.count() == docs.count()
    held = scored.where("doc_id % 4 = 0").join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in held) >= 0.95 * len(held)
    assert all(math.isclose(sum(r.attention), 1.0) for r in held)


def test_gradients_against_finite_differences():
    draw = np.random.default_rng(5)
    model, x, bounds, labels = AttentionModel(6, width=4), draw.normal(size=(9, 6)), np.array([0, 1, 5, 9]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        score = model._forward(x, bounds)[-1]
        return -float(np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score)))

    for name, found in model._gradients(x, bounds, labels).items():
        weights = model.weights[name]
        for at in np.ndindex(weights.shape):
            kept, around = weights[at], []
            for step in (1e-5, -1e-5):
                weights[at] = kept + step
                around.append(loss())
            weights[at] = kept
            assert math.isclose((around[0] - around[1]) / 2e-5, found[at], rel_tol=1e-4, abs_tol=1e-8)


def test_quality_is_learned_from_words_alone(spark):
    # Made-up texts that differ in their words only: all have the same letters and lengths.
    draw = random.Random(4)
    good, poor = ["abcd", "cdab", "bdca"], ["dcba", "badc", "acdb"]
    texts = [" ".join(draw.choice(good if n % 2 else poor) for _ in range(80)) for n in range(400)]
    docs = table(spark, rows_of(texts))
    marks = {r[0]: n % 2 for n, r in enumerate(rows_of(texts))}
    labels = spark.createDataFrame(list(marks.items()), "doc_id long, quality int")
    held = score_quality(docs, labels, docs.where("doc_id % 5 != 0")).where("doc_id % 5 = 0").collect()
    assert sum((r.score >= 0.5) == (marks[r.doc_id] == 1) for r in held) >= 0.95 * len(held)


def test_sample_is_bounded_by_bytes_and_takes_long_texts(spark):
    texts = ["a" * 300_000, *(f"text {n}" for n in range(50))]
    docs = table(spark, rows_of(texts))
    labels = docs.selectExpr("doc_id", "1 AS toxic")
    assert set(labelled_sample(docs, labels, "toxic")[0].to_pylist()) == set(texts)
    assert sum(map(len, labelled_sample(docs, labels, "toxic", most_bytes=100)[0].to_pylist())) <= 300_000
    assert len(labelled_sample(docs, labels, "toxic", most=7)[0]) == 7


def test_no_labels_and_empty_tables(spark, labelled, tokenizer):
    docs, labels = labelled
    none, no_labels = spark.createDataFrame([], SCHEMA), labels.limit(0)
    alike, = {r.score for r in score_toxicity(docs, learn_toxicity(docs, no_labels)).collect()}
    assert alike < 0.3
    assert score_quality(docs, no_labels).count() == docs.count()
    assert score_toxicity(none, learn_toxicity(none, labels)).collect() == []
    assert score_quality(none, labels).collect() == []
    assert score_texts(none, tokenizer, F.lit(True)).collect() == []
    untrained = score_texts(docs.limit(3), tokenizer, F.lit(False)).collect()
    assert all(r.train_tokens == 0 and math.isfinite(r.score) for r in untrained)
