"""Text quality by attention over passages (multiple-instance learning).

Only whole texts are labelled, yet a text may be poor in places. Each text is a bag of passages.
Every passage is encoded from its words, hashed into buckets, and its surface (letters, marks,
case, word lengths, repetition), a gated attention network learns from the texts' labels how much each passage matters, and the
text's score comes from the weighted mean of its encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from warmspell.llm.sampling import SAMPLE, labelled_sample
from warmspell.llm.text import gather_runs, offsets_of, owners, slices, space_words

PASSAGE_WORDS = 64
# Characters counted together; all others count as other marks.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-?()", "!", "|", "#$%&*+=<>@^~_/\\[]{}")
# Buckets that words are hashed into, with A-Z in lower case.
WORD_BUCKETS = 128
# Numbers that describe a passage: each class's share, those that ``passages`` adds, and each bucket's share.
FEATURES = len(CLASSES) + 1 + 5 + WORD_BUCKETS
# By what each number is divided besides its spread: all buckets together weigh less than one other
# number at first, so that few labelled texts do not teach chance words.
DAMPING = np.repeat([1.0, 30.0], [FEATURES - WORD_BUCKETS, WORD_BUCKETS])
# Bytes of labelled text worked on at a time.
LOT_BYTES = 2 << 20


def _class_table() -> np.ndarray:
    table = np.full(256, len(CLASSES), dtype=np.uint8)
    table[0x80:] = 0  # letters beyond ASCII
    for number, chars in enumerate(CLASSES):
        table[[ord(c) for c in chars]] = number
    return table


_CLASS = _class_table()


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and each text's bounds in them. An empty text has one passage."""
    words, offsets = space_words(texts)
    counts = np.diff(offsets)
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bounds = offsets_of(per_text)
    begin = np.repeat(offsets[:-1], per_text) + PASSAGE_WORDS * (np.arange(bounds[-1]) - np.repeat(bounds[:-1], per_text))
    end = np.minimum(begin + PASSAGE_WORDS, np.repeat(offsets[1:], per_text))
    n = np.maximum(end - begin, 1).astype(np.float64)
    between = lambda values: (sums := offsets_of(values))[end] - sums[begin]

    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    at = offsets_of(sizes)
    first = np.frombuffer(words.buffers()[1], np.int32)[words.offset] if len(words) else 0
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[first:first + at[-1]] if len(words) else np.zeros(0, np.uint8)
    kinds = _CLASS[data]
    full = np.flatnonzero(end > begin)
    shares = np.zeros((len(n), len(CLASSES) + 1))
    for kind in range(shares.shape[1]):
        if len(full):
            shares[full, kind] = np.add.reduceat(kinds == kind, at[begin[full]], dtype=np.int64)
    shares /= np.maximum(at[end] - at[begin], 1)[:, None]

    coded = pc.dictionary_encode(words)
    codes = coded.indices.to_numpy().astype(np.int64)
    again = np.zeros(len(codes), dtype=bool)
    again[1:] = codes[1:] == codes[:-1]
    owner = np.repeat(np.arange(len(n)), end - begin)
    distinct = np.bincount(np.unique(owner * (codes.max(initial=0) + 1) + codes) // (codes.max(initial=0) + 1), minlength=len(n))
    bucket = np.fromiter(map(xxh64_intdigest, pc.ascii_lower(coded.dictionary).to_pylist()), np.uint64, len(coded.dictionary)) % np.uint64(WORD_BUCKETS)
    used = np.bincount(owner * WORD_BUCKETS + bucket.astype(np.int64)[codes], minlength=len(n) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    mean = between(sizes) / n
    spread = np.sqrt(np.maximum(between(sizes * sizes) / n - mean * mean, 0.0))
    surface = [shares, mean / 10, spread / 10, between(again) / n, distinct / n, np.log1p(end - begin) / 4]
    return np.column_stack([*surface, (used / n[:, None]).astype(np.float32)]).astype(np.float32), bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


class AttentionModel:
    """Encoder, gated attention and output weights, fitted by gradient descent."""

    def __init__(self, features: int, width: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        weights = lambda *shape: draw.normal(0.0, shape[0] ** -0.5, shape)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.weights = {"encode": weights(features, width), "bias": np.zeros(width), "value": weights(width, width),
                        "gate": weights(width, width), "attend": weights(width, 1), "out": weights(width, 1), "base": np.zeros(1)}

    def _forward(self, x: np.ndarray, bounds: np.ndarray) -> tuple:
        w = self.weights
        text = owners(bounds)
        coded = np.tanh(x @ w["encode"] + w["bias"])
        value, gate = np.tanh(coded @ w["value"]), _sigmoid(coded @ w["gate"])
        energy = ((value * gate) @ w["attend"])[:, 0]
        energy = np.exp(energy - np.maximum.reduceat(energy, bounds[:-1])[text])
        attention = (energy / np.add.reduceat(energy, bounds[:-1])[text])[:, None]
        pooled = np.add.reduceat(attention * coded, bounds[:-1])
        return text, coded, value, gate, attention, pooled, _sigmoid((pooled @ w["out"])[:, 0] + w["base"])

    def _gradients(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        text, coded, value, gate, attention, pooled, score = self._forward(x, bounds)
        error = ((score - labels) / len(labels))[:, None]
        pull = (error @ w["out"].T)[text]
        reward = (coded * pull).sum(axis=1, keepdims=True)
        energy = attention * (reward - np.add.reduceat(attention * reward, bounds[:-1])[text])
        hidden = energy @ w["attend"].T
        d_value, d_gate = hidden * gate * (1 - value ** 2), hidden * value * gate * (1 - gate)
        d_coded = (attention * pull + d_value @ w["value"].T + d_gate @ w["gate"].T) * (1 - coded ** 2)
        return {"encode": x.T @ d_coded, "bias": d_coded.sum(axis=0), "value": coded.T @ d_value, "gate": coded.T @ d_gate,
                "attend": (value * gate).T @ energy, "out": pooled.T @ error, "base": error.sum(axis=0)}

    def fit(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int = 20, batch: int = 128,
            rate: float = 0.02, seed: int = 7, damping: np.ndarray | float = 1.0) -> AttentionModel:
        """Minimise the log loss over texts with Adam; features with more ``damping`` are learned from more slowly."""
        if not len(labels):
            return self
        self.mean, self.scale = x.mean(axis=0), ((x.std(axis=0) + 1e-3) * damping).astype(x.dtype)
        x = (x - self.mean) / self.scale
        draw, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for epoch in range(epochs):
            order = draw.permutation(len(labels))
            for chosen in np.array_split(order, -(-len(order) // batch)):
                sizes = bounds[chosen + 1] - bounds[chosen]
                found = self._gradients(x[gather_runs(bounds[chosen], sizes)], offsets_of(sizes), labels[chosen])
                step += 1
                for k, g in found.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    size = rate * (1 - epoch / epochs) * first[k] / (1 - 0.9 ** step)
                    self.weights[k] -= size / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def score(self, x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's score, and each passage's share of the attention."""
        if len(bounds) < 2:
            return np.zeros(0), np.zeros(0)
        *_, attention, _, score = self._forward((x - self.mean) / self.scale, bounds)
        return score, attention[:, 0]


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: DataFrame | None = None, sample: int = SAMPLE) -> DataFrame:
    """How likely each text is of good quality, and how much each passage weighs in that.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1) for some rows of ``learn_from`` (by default
    ``docs``), of which up to ``sample`` are learned from.

    Returns ``doc_id``, ``score`` (0 to 1) and ``attention`` (one share per passage of
    ``PASSAGE_WORDS`` words, summing to 1). NULL and empty texts have one empty passage and all get
    one score. Without labels every text scores by the untrained model. Rows with equal or NULL ids
    are scored each for itself. Other columns are ignored.
    """
    texts, good = labelled_sample(docs if learn_from is None else learn_from, labels, "quality", sample)
    parts = [passages(part.column("text")) for part in slices([pa.record_batch([texts], names=["text"])], max_bytes=LOT_BYTES)]
    x = np.concatenate([np.zeros((0, FEATURES), np.float32), *(x for x, _ in parts)])
    bounds = offsets_of(np.concatenate([np.zeros(0, np.int64), *(np.diff(bounds) for _, bounds in parts)]))
    del parts
    model = AttentionModel(FEATURES).fit(x, bounds, good.astype(np.float64), damping=DAMPING)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x, bounds = passages(part.column("text"))
            score, attention = model.score(x, bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(attention))],
                names=["doc_id", "score", "attention"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, attention array<double>")
