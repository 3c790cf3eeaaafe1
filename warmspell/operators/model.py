"""The high-risk classifier: model-ready rows, a repeatable keyed split,
logistic regression, scoring and evaluation.

The label is a threshold on ``temperature_anomaly``, which is also a feature,
so a high score measures how well the model recovers the labelling rule, not
forecasting skill.  The features are collinear (anomaly = level - baseline), so
the coefficients are not unique, while the predicted probabilities are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from warmspell.operators.ranking import value_prefix_totals

LABEL = "high_climate_risk"
YEARLY_FEATURES = ("year", "avg_yearly_temperature", "historical_avg_temperature", "temperature_anomaly")
ROLLING_FEATURES = ("year", "rolling_12_month_avg_temp", "historical_avg_temperature", "temperature_anomaly")
SPLIT_SEED = "42"
TRAIN_PERCENT = 80


def complete_cases(df: DataFrame, cols) -> DataFrame:
    """Rows where none of ``cols`` is NULL or (for floating columns) NaN."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    conds = [F.col(c).isNotNull() & (~F.isnan(F.col(c)) if c in floating else F.lit(True)) for c in cols]
    return df.filter(reduce(lambda a, b: a & b, conds))


def feature_vectors(gold: DataFrame, keys, features=YEARLY_FEATURES, label: str = LABEL) -> DataFrame:
    """Complete cases with the features packed, in order, as ``array<double>``."""
    keys = list(keys)
    rows = complete_cases(gold, list(features) + [label])
    year = [] if "year" in keys else ["year"]
    return rows.select(*keys, *year, F.array(*[F.col(c).cast("double") for c in features]).alias("features"), label)


def split_bucket(keys, seed: str = SPLIT_SEED):
    """0-99 from the first 8 hex digits of MD5('<seed>|<key>|...|<year>')."""
    text = F.concat_ws("|", F.lit(seed), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") % 100


def keyed_split(df: DataFrame, keys, seed: str = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``split``: 'train' or 'test' from a hash of the row's key, about
    ``train_percent``/rest.  It depends only on the key, never on row order or
    partitioning, so reruns and other engines agree."""
    return df.withColumn("split", F.when(split_bucket(keys, seed) < train_percent, F.lit("train")).otherwise(F.lit("test")))


def train_test_split(df: DataFrame, train: float = 0.8, seed: int = 42, keys=None):
    """``(train, test)``: by key hash when ``keys`` is given, otherwise Spark's
    seeded ``randomSplit`` (which depends on partitioning)."""
    if keys:
        split = keyed_split(df, keys, str(seed), int(round(train * 100)))
        return (split.filter(F.col("split") == "train").drop("split"),
                split.filter(F.col("split") == "test").drop("split"))
    return tuple(df.randomSplit([train, 1 - train], seed))


def fit_classifier(train: DataFrame, features=YEARLY_FEATURES, label: str = LABEL, **params) -> PipelineModel:
    """Binary logistic regression with an intercept and no penalty.

    Spark's defaults otherwise (L-BFGS, up to 100 iterations, tolerance 1e-6,
    threshold 0.5, standardized internally, coefficients reported on the
    original scale); ``params`` overrides them.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol=label, regParam=0.0, fitIntercept=True, **params)
    return Pipeline(stages=[assembler, lr]).fit(train.withColumn(label, F.col(label).cast("double")))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (1.0 when p > 0.5) and ``probability`` ([1 - p, p]) as an array."""
    scored = model.transform(df)
    return (scored.withColumn("probability", vector_to_array("probability"))
                  .drop("_features", "rawPrediction"))


def model_coefficients(model: PipelineModel, features=YEARLY_FEATURES):
    """``[(feature, coefficient), ..., ("intercept", b)]`` of a fitted pipeline."""
    lr = model.stages[-1]
    pairs = list(zip(features, [float(c) for c in lr.coefficients]))
    return pairs + [("intercept", float(lr.intercept))]


def roc_auc(df: DataFrame, label: str = LABEL, score_col: str = "p", buckets: int = 64) -> DataFrame:
    """One row: ``test_rows``, ``positives`` and the exact area under the ROC curve.

    The AUC is the share of (positive, negative) pairs where the positive scores
    higher, a tie counting one half; NULL when either class is absent.  It is
    computed from per-score counts and a distributed prefix sum of negatives
    (``operators.ranking``), never by pairing rows.
    """
    is_pos = (F.col(label) == 1).cast("long")
    per_score = value_prefix_totals(df, score_col, {"pos": is_pos, "neg": 1 - is_pos}, buckets=buckets)
    pairs = (per_score.agg(F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("_wins"),
                           F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg")))
    counts = df.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col(label) == 1).alias("positives"))
    # Two single-row aggregates combined by a union and one more aggregate.
    none_long, none_double = F.lit(None).cast("long"), F.lit(None).cast("double")
    both = counts.select("test_rows", "positives", none_double.alias("_wins"), none_long.alias("_pos"),
                         none_long.alias("_neg")).unionByName(
        pairs.select(none_long.alias("test_rows"), none_long.alias("positives"), "_wins", "_pos", "_neg"))
    one = both.agg(*[F.max(c).alias(c) for c in ("test_rows", "positives", "_wins", "_pos", "_neg")])
    auc = F.when((F.col("_pos") > 0) & (F.col("_neg") > 0), F.col("_wins") / (F.col("_pos") * F.col("_neg")))
    return one.select("test_rows", "positives", auc.alias("auc"))


def confusion_matrix(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Counts per (label, prediction) pair that occurs."""
    return df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("count"))


def risk_predictions(gold: DataFrame, keys, out_cols, features=YEARLY_FEATURES, label: str = LABEL,
                     split_keys=None) -> tuple[DataFrame, PipelineModel, DataFrame]:
    """Fit once on the keyed training split and score the test split.

    Returns ``(predictions, model, split)``: the test rows with ``out_cols``,
    ``prediction`` and ``probability``; the fitted pipeline; and the complete
    cases with their ``split``.  Fitting and scoring read ``gold`` several times; if it
    was stored with its ``split``, rows are not hashed anew each time.
    """
    complete = complete_cases(gold, list(features) + [label])
    if "split" not in gold.columns:
        complete = keyed_split(complete, list(split_keys or list(keys) + ["year"]))
    model = fit_classifier(complete.filter(F.col("split") == "train"), features, label)
    test = complete.filter(F.col("split") == "test")
    predictions = score(model, test).select(*out_cols, "prediction", "probability")
    return predictions, model, complete
