"""Classifier jobs: predictions per grain, recorded training runs and scoring
with the newest recorded model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from warmspell.operators import model as m
from warmspell.session import work_root
from warmspell.sources.store import TableStore

COUNTRY_PREDICTIONS_TABLE = "gold_country_climate_predictions"
STATE_PREDICTIONS_TABLE = "gold_state_climate_predictions"
CITY_PREDICTIONS_TABLE = "gold_city_climate_predictions"
RUNS_TABLE = "model_runs"
DEFAULT_EXPERIMENT = "climate_risk_country_model"

COUNTRY_OUT = ("country", "year", "avg_yearly_temperature", "historical_avg_temperature", "temperature_anomaly",
               "high_climate_risk")
STATE_OUT = ("country", "state", "year", "avg_yearly_temperature", "historical_avg_temperature",
             "temperature_anomaly", "high_climate_risk")
CITY_OUT = ("country", "city", "date", "rolling_12_month_avg_temp", "temperature_anomaly", "high_climate_risk")

RUN_SCHEMA = StructType([
    StructField("experiment", StringType()), StructField("version", LongType()),
    StructField("train_rows", LongType()), StructField("test_rows", LongType()),
    StructField("auc", DoubleType()), StructField("model_path", StringType()),
])


def country_predictions(gold_country: DataFrame):
    """Test-split predictions of the country classifier, its model and the split."""
    return m.risk_predictions(gold_country, ["country"], COUNTRY_OUT)


def state_predictions(gold_state: DataFrame):
    return m.risk_predictions(gold_state, ["country", "state"], STATE_OUT)


def city_predictions(gold_city: DataFrame):
    """City readings, rolling mean as the level; a city-year's rows share a split."""
    return m.risk_predictions(gold_city, ["country", "city"], CITY_OUT, features=m.ROLLING_FEATURES)


def test_auc(predictions: DataFrame) -> DataFrame:
    """``(test_rows, positives, auc)`` with the score p = probability[1]."""
    return m.roc_auc(predictions.withColumn("p", F.col("probability")[1]), m.LABEL, "p")


def coefficients(spark: SparkSession, model: PipelineModel, features=m.YEARLY_FEATURES) -> DataFrame:
    return spark.createDataFrame(m.model_coefficients(model, features), "feature string, coefficient double")


def _next_version(store: TableStore, experiment: str) -> int:
    if not store.exists(RUNS_TABLE):
        return 1
    row = store.read(RUNS_TABLE).filter(F.col("experiment") == experiment).agg(F.max("version")).first()
    return (row[0] or 0) + 1


def tracked_training_run(spark: SparkSession, gold_country: DataFrame, store: TableStore,
                         experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Fit the country classifier, evaluate it on the test split, save the model
    and append ``(experiment, version, train_rows, test_rows, auc, model_path)``
    to the runs table.  Returns the appended record.

    Versions are assigned from the runs table, so one writer per experiment at
    a time is assumed.
    """
    work_root(spark)
    # The fit, the metrics and the counts are separate actions: give them one
    # computed copy of the input, written to the shared checkpoint folder.
    predictions, model, split = country_predictions(gold_country.checkpoint())
    version = _next_version(store, experiment)
    path = f"{store.root}/models/{experiment}/v{version:06d}"
    model.save(path)
    metrics = test_auc(predictions).first()
    train_rows = split.filter(F.col("split") == "train").count()
    record = spark.createDataFrame(
        [(experiment, version, train_rows, metrics["test_rows"], metrics["auc"], path)], RUN_SCHEMA)
    store.append(record, RUNS_TABLE)
    return store.read(RUNS_TABLE).filter((F.col("experiment") == experiment) & (F.col("version") == version))


def latest_model_path(store: TableStore, experiment: str = DEFAULT_EXPERIMENT) -> str:
    if not store.exists(RUNS_TABLE):
        raise LookupError(f"no recorded run for experiment {experiment!r}: the runs table does not exist")
    row = (store.read(RUNS_TABLE).filter(F.col("experiment") == experiment)
                .orderBy(F.col("version").desc()).select("model_path").first())
    if row is None:
        raise LookupError(f"no recorded run for experiment {experiment!r}")
    return row["model_path"]


def score_with_latest_model(gold_country: DataFrame, store: TableStore, experiment: str = DEFAULT_EXPERIMENT,
                            table: str = COUNTRY_PREDICTIONS_TABLE) -> DataFrame:
    """Score the country test split with the newest saved model, no refit, and
    store the predictions; returns the stored table."""
    model = PipelineModel.load(latest_model_path(store, experiment))
    test = m.keyed_split(m.complete_cases(gold_country, list(m.YEARLY_FEATURES) + [m.LABEL]), ["country", "year"])
    test = test.filter(F.col("split") == "test")
    store.overwrite(m.score(model, test).select(*COUNTRY_OUT, "prediction", "probability"), table)
    return store.read(table)
