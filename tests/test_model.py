"""Split, classifier, metrics and ranking."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from warmspell.operators import model as m
from warmspell.operators.grains import COUNTRY
from warmspell.operators.ranking import descending_rank
from warmspell.plans import layers, models
from warmspell.sources.store import TableStore


def test_auc_and_confusion_hand_worked(spark):
    pairs = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.6), (0, 0.5), (0, 0.1)]
    df = spark.createDataFrame(pairs, "high_climate_risk int, p double")
    row = m.roc_auc(df, score_col="p").first()
    assert (row.test_rows, row.positives) == (6, 3) and math.isclose(row.auc, 6.5 / 9)
    scored = df.withColumn("prediction", (F.col("p") > 0.5).cast("double"))
    counts = {(r[0], r[1]): r["count"] for r in m.confusion_matrix(scored).collect()}
    assert counts == {(1, 1.0): 2, (0, 1.0): 1, (1, 0.0): 1, (0, 0.0): 2}


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.3)], "high_climate_risk int, p double")
    assert m.roc_auc(df, score_col="p").first().auc is None


def test_auc_reads_scores_once_besides_counting_them(spark):
    reads = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    rows = [(i % 3 == 0, i / 50) for i in range(50)]
    df = spark.createDataFrame([(int(label), p) for label, p in rows], "high_climate_risk int, p double")
    assert math.isclose(m.roc_auc(df.mapInArrow(seen, df.schema), score_col="p").first().auc, _pairwise_auc(rows), rel_tol=1e-12)
    assert reads.value == 2 * len(rows)


def _pairwise_auc(rows):
    pos = [s for label, s in rows if label == 1]
    neg = [s for label, s in rows if label == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg)) if pos and neg else None


scores = st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0])),
                  min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scores)
def test_auc_equals_pairwise_count(spark, rows):
    df = spark.createDataFrame(rows, "high_climate_risk int, p double")
    got = m.roc_auc(df, score_col="p", buckets=4).first().auc
    want = _pairwise_auc(rows)
    assert (got is None and want is None) or math.isclose(got, want, rel_tol=1e-12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.just(float("nan"))), min_size=1, max_size=50))
def test_descending_rank_matches_sql_rank(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r.id: r["rank"] for r in descending_rank(df, "v", buckets=3).collect()}
    valid = [v for v in values if v is not None and not math.isnan(v)]
    for i, v in enumerate(values):
        want = None if v is None or math.isnan(v) else 1 + sum(1 for w in valid if w > v)
        assert got[i] == want


@pytest.fixture(scope="module")
def country_gold(spark, data_root):
    return layers.gold_from_source(spark, f"{data_root}/sf0.01", COUNTRY).cache()


def test_keyed_split_is_complete_disjoint_and_stable(country_gold):
    a = m.keyed_split(m.feature_vectors(country_gold, ["country"]), ["country", "year"])
    b = m.keyed_split(m.feature_vectors(country_gold.repartition(7), ["country"]), ["country", "year"])
    left = {(r.country, r.year): r.split for r in a.collect()}
    right = {(r.country, r.year): r.split for r in b.collect()}
    assert left == right
    assert set(left.values()) == {"train", "test"}
    assert 0.65 < sum(v == "train" for v in left.values()) / len(left) < 0.95


def _sigmoid(z):
    return np.where(z >= 0, 1 / (1 + np.exp(-np.abs(z))), np.exp(-np.abs(z)) / (1 + np.exp(-np.abs(z))))


def _newton_probabilities(train_x, train_y, test_x):
    """Unpenalized logistic regression by Newton's method on standardized features."""
    mu, sd = train_x.mean(axis=0), train_x.std(axis=0)
    sd[sd == 0] = 1

    def design(x):
        return np.column_stack([np.ones(len(x)), (x - mu) / sd])

    xd, beta = design(train_x), np.zeros(train_x.shape[1] + 1)
    for _ in range(100):
        p = _sigmoid(xd @ beta)
        step = np.linalg.solve(xd.T @ (xd * (p * (1 - p))[:, None]) + 1e-12 * np.eye(len(beta)), xd.T @ (train_y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return _sigmoid(design(test_x) @ beta)


def test_probabilities_match_maximum_likelihood(country_gold):
    predictions, _, split = models.country_predictions(country_gold)
    feats = ["year", "avg_yearly_temperature", "historical_avg_temperature"]
    train = split.filter(F.col("split") == "train").select(*feats, "high_climate_risk").collect()
    test = predictions.orderBy("country", "year").collect()
    x = np.array([[r[c] for c in feats] for r in train], dtype=float)
    y = np.array([r.high_climate_risk for r in train], dtype=float)
    want = _newton_probabilities(x, y, np.array([[r[c] for c in feats] for r in test], dtype=float))
    got = np.array([r.probability[1] for r in test])
    assert np.abs(got - want).max() < 1e-3
    assert all(r.prediction == (1.0 if r.probability[1] > 0.5 else 0.0) for r in test)
    assert all(math.isclose(r.probability[0] + r.probability[1], 1.0) for r in test)


def test_tracked_run_and_latest_model(spark, country_gold, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(LookupError):
        models.score_with_latest_model(country_gold, store)
    first = models.tracked_training_run(spark, country_gold, store).first()
    second = models.tracked_training_run(spark, country_gold, store).first()
    assert (first.version, second.version) == (1, 2)
    assert first.train_rows + first.test_rows == m.complete_cases(country_gold, list(m.YEARLY_FEATURES)).count()
    scored = {(r.country, r.year): r.probability for r in models.score_with_latest_model(country_gold, store).collect()}
    fitted = {(r.country, r.year): r.probability for r in models.country_predictions(country_gold)[0].collect()}
    assert scored.keys() == fitted.keys()
    assert max(abs(scored[k][1] - fitted[k][1]) for k in scored) < 1e-9


def test_coefficients_reproduce_probabilities(spark, country_gold):
    predictions, model, _ = models.country_predictions(country_gold)
    coef = dict(m.model_coefficients(model))
    for r in predictions.collect():
        z = coef["intercept"] + sum(coef[f] * float(r[f]) for f in m.YEARLY_FEATURES)
        p = 1 / (1 + math.exp(-z)) if z >= 0 else math.exp(z) / (1 + math.exp(z))
        assert abs(p - r.probability[1]) < 1e-6


def test_grain_model_auc_equals_pairwise_count(spark, data_root):
    from warmspell.plans import queries as q
    source = f"{data_root}/sf0.001"
    for predictions, auc in ((q.state_risk_predictions, q.state_model_auc), (q.city_risk_predictions, q.city_model_auc)):
        rows = [(r.high_climate_risk, r.probability[1]) for r in predictions(spark, source).collect()]
        got = auc(spark, source).first()
        assert got.test_rows == len(rows) and got.positives == sum(label for label, _ in rows)
        want = _pairwise_auc(rows)
        assert (got.auc is None and want is None) or math.isclose(got.auc, want, rel_tol=1e-12)


def test_random_split_is_disjoint_and_complete(spark):
    df = spark.range(500).withColumnRenamed("id", "k")
    train, test = m.train_test_split(df, 0.8, 42)
    left, right = {r.k for r in train.collect()}, {r.k for r in test.collect()}
    assert not left & right and left | right == set(range(500))
    assert 300 < len(left) < 480
