"""Toxic passages as maximum-scoring segments of word log-odds.

1. Learning. From a bounded sample of labelled texts: how many toxic and how many clean texts
   hold each word. A word's share of toxic texts is drawn towards that of its stem (its first
   letters), and the stem's towards the overall share, by Dirichlet priors, so that rare words
   say little by themselves. A word's score is the log-odds of that share against the overall
   one, less twice its standard error and a constant: clean text scores below zero on average.
2. Search. One scan finds every maximal run of words whose scores add up to more than any
   extension of the run would: the passages that may be toxic.
3. Calibration. In clean text the best passage's score follows an extreme-value law: for ``n``
   words, ``P(best >= x) = 1 - exp(-K n exp(-L x))``. ``L`` solves ``E[exp(L score)] = 1`` over
   clean words and ``K`` is fitted to held-back clean texts. The chance that a text is toxic
   follows from that probability and its distribution over held-back toxic texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmspell.llm.sampling import SAMPLE, labelled_sample
from warmspell.llm.text import letter_words, owners, slices

# Greatest L: few clean texts hold too few high scores to prove a steeper fall.
STEEPEST = 3.0


# Letters of a word's stem.
STEM = 5
# Bytes of labelled text worked on at a time.
LOT_BYTES = 2 << 20


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal-scoring run ``(start, end, score)``, in order, by one scan.

    A run has the greatest sum of all runs within it, and none of the longer runs that hold it
    has a greater one without a part that is better still. Only positive sums count.
    """
    sums = np.cumsum(scores)
    found: list[list] = []  # start, end, sum before the start, sum at the end, last run that began lower
    for at in np.flatnonzero(scores > 0).tolist():
        run = [at, at + 1, float(sums[at] - scores[at]), float(sums[at]), -1]
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= run[2]:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= run[3]:
                run[4] = lower
                found.append(run)
                break
            run[0], run[2] = found[lower][0], found[lower][2]
            del found[lower:]
    return [(start, end, high - low) for start, end, low, high, _ in found]


def _stems(words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, STEM)


def _texts_with(words: pa.Array, doc: np.ndarray, toxic: np.ndarray) -> pa.Table:
    """Distinct words, and the toxic and clean texts that hold each."""
    coded = pc.dictionary_encode(words)
    pairs = np.unique(coded.indices.to_numpy().astype(np.int64) * len(toxic) + doc)
    code, doc = np.divmod(pairs, len(toxic))
    size = len(coded.dictionary)
    return pa.table({"word": coded.dictionary, "toxic": np.bincount(code, toxic[doc], size), "clean": np.bincount(code, ~toxic[doc], size)})


def _added_up(counts: list[pa.Table]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Counts of several lots of texts, word by word."""
    none = pa.table({"word": pa.array([], pa.string()), "toxic": pa.array([], pa.float64()), "clean": pa.array([], pa.float64())})
    total = pa.concat_tables([none, *counts]).group_by("word", use_threads=False).aggregate([("toxic", "sum"), ("clean", "sum")])
    return total["word"].combine_chunks(), total["toxic_sum"].to_numpy(), total["clean_sum"].to_numpy()


@dataclass
class ToxicityModel:
    """Word scores and the laws of the best passage's score; see the module's notes."""

    words: pa.Array
    word_scores: np.ndarray
    stems: pa.Array
    stem_scores: np.ndarray
    other: float
    share: float
    decay: float = 1.0  # L
    size: float = 1.0  # K
    shape: float = 0.1  # of the distribution of P over toxic texts: P ** (shape - 1)

    def score_words(self, words: pa.Array) -> np.ndarray:
        coded = pc.dictionary_encode(words)
        at = lambda keys, known: pc.fill_null(pc.index_in(keys, known), -1).to_numpy()
        stem, word = at(_stems(coded.dictionary), self.stems), at(coded.dictionary, self.words)
        scores = np.append(self.stem_scores, self.other)[stem]
        codes = coded.indices.to_numpy()
        scores = np.where(word >= 0, np.append(self.word_scores, 0.0)[word], scores)[codes]
        again = np.flatnonzero(codes[1:] == codes[:-1]) + 1  # a word said over and over counts once
        scores[again] = np.minimum(scores[again], self.other)
        return scores

    def chance_in_clean(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Chance that a clean text of ``n_words`` has a passage with at least this score."""
        chance = -np.expm1(-self.size * n_words * np.exp(-self.decay * best))
        return np.where(best > 0, np.clip(chance, 1e-300, 1.0), 1.0)

    def probability(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Chance that a text with this best score is toxic."""
        density = self.shape * self.chance_in_clean(best, n_words) ** (self.shape - 1.0)
        return self.share * density / (self.share * density + 1.0 - self.share)


def fit(texts: pa.Array, toxic: np.ndarray, strength: float = 20.0, caution: float = 2.0,
        drift: float = 0.25) -> ToxicityModel:
    """Learn from labelled texts; every fourth is held back for calibration.

    ``strength`` is the weight of each Dirichlet prior in texts, ``caution`` the standard errors that
    a word's log-odds are lowered by, and ``drift`` what every score is lowered by besides. Without
    labelled texts, every text gets the same low score.
    """
    held = np.arange(len(toxic)) % 4 == 3
    share = (toxic.sum() + 0.5) / (len(toxic) + 1.0)

    def lots(rows: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Words of some of the texts, each text's bounds in them, and its label."""
        chosen = pa.record_batch([texts.take(pa.array(rows)), pa.array(toxic[rows])], names=["text", "toxic"])
        for part in slices([chosen], max_bytes=LOT_BYTES):
            yield *letter_words(part.column("text")), part.column("toxic").to_numpy(zero_copy_only=False)

    by_stem, by_word = [], []
    for words, offsets, label in lots(np.flatnonzero(~held)):
        by_stem.append(_texts_with(_stems(words), owners(offsets), label))
        by_word.append(_texts_with(words, owners(offsets), label))
    stems, stem_toxic, stem_clean = _added_up(by_stem)
    known, word_toxic, word_clean = _added_up(by_word)
    against = np.log(share / (1.0 - share))

    def score(toxic: np.ndarray, clean: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        """Log-odds against the overall share, less their standard error times ``caution``."""
        toxic, clean = toxic + strength * prior, clean + strength * (1.0 - prior)
        return np.log(toxic / clean) - against - caution * np.sqrt(1.0 / toxic + 1.0 / clean) - drift

    stem_share = (stem_toxic + strength * share) / (stem_toxic + stem_clean + strength)
    often = word_toxic + word_clean > 1
    prior = stem_share[pc.index_in(_stems(known), stems).to_numpy()]
    model = ToxicityModel(known.filter(pa.array(often)), score(word_toxic, word_clean, prior)[often],
                          stems, score(stem_toxic, stem_clean, share), -drift, share)

    back = [(model.score_words(words), offsets, label) for words, offsets, label in lots(np.flatnonzero(held))]
    clean = np.concatenate([np.zeros(0), *(scores[~label[owners(offsets)]] for scores, offsets, label in back)])
    low, high = 1e-3, STEEPEST
    for _ in range(50):  # E[exp(L score)] crosses 1 once above 0 if the mean is negative
        middle = (low + high) / 2
        low, high = (middle, high) if len(clean) and np.exp(middle * clean).mean() < 1.0 else (low, middle)
    model.decay = low
    best, n_words = (np.concatenate([np.zeros(0), *x]) for x in zip(([], []), *(best_scores(scores, offsets) for scores, offsets, _ in back)))
    label = np.concatenate([np.zeros(0, bool), *(label for *_, label in back)])
    calm = ~label & (n_words > 0)
    if calm.any():
        # The most likely K, given that K n exp(-L best) is exponential with mean 1.
        model.size = 1.0 / max(np.mean(n_words[calm] * np.exp(-model.decay * best[calm])), 1e-12)
    if label.any():
        surprise = -np.log(model.chance_in_clean(best, n_words)[label])
        model.shape = float(np.clip(1.0 / max(surprise.mean(), 1e-9), 0.01, 0.9))
    return model


def best_scores(scores: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best passage's score of each text (0 without one), and its number of words."""
    best = [max((s for _, _, s in segments(scores[a:b])), default=0.0) for a, b in zip(offsets, offsets[1:])]
    return np.array(best), np.diff(offsets)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from up to ``sample`` rows of ``docs`` for which ``labels`` has ``toxic`` (0 or 1)."""
    return fit(*labelled_sample(docs, labels, "toxic", sample))


def score_toxicity(docs: DataFrame, model: ToxicityModel, significant: float = 0.01) -> DataFrame:
    """How likely each text is toxic, and which passages make it so.

    Returns ``doc_id``, ``n_words``, ``score`` (0 to 1) and ``passages``: ``start`` and ``end``
    (words), ``score``, and ``chance`` (of one as high in clean text) where that is at most
    ``significant``. NULL and empty texts have no passages and the lowest score. Rows with equal
    or NULL ids are scored each for itself. Other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, offsets = letter_words(part.column("text"))
            scores, n_words = model.score_words(words), np.diff(offsets)
            found = [segments(scores[a:b]) for a, b in zip(offsets, offsets[1:])]
            best = np.array([max((s for _, _, s in runs), default=0.0) for runs in found])
            passages = []
            for runs, n in zip(found, n_words.tolist()):
                chances = model.chance_in_clean(np.array([s for _, _, s in runs]), np.float64(n)).tolist()
                passages.append([{"start": a, "end": b, "score": s, "chance": p}
                                 for (a, b, s), p in zip(runs, chances) if p <= significant])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words), pa.array(model.probability(best, n_words)),
                 pa.array(passages, passage)], names=["doc_id", "n_words", "score", "passages"])

    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("chance", pa.float64())]))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, score double, "
             "passages array<struct<start: long, end: long, score: double, chance: double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``. No row is shuffled."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, offsets = letter_words(part.column("text"))
            clean = model.probability(*best_scores(model.score_words(words), offsets)) < threshold
            yield part.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
