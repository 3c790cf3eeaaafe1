"""Forecasts of next year's risk and of next month's temperature from what is known before."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmspell.operators import hindsight
from warmspell.operators import model as m
from warmspell.operators.indicators import LEVEL
from warmspell.operators.panel import PAST_COLUMNS

FORECASTS_TABLE = "next_year_risk_forecasts"
FEATURES = ("year", LEVEL, hindsight.BASELINE_AS_OF, hindsight.ANOMALY_AS_OF)


def next_year_forecasts(as_of: DataFrame, keys, train_percent: int = 80) -> DataFrame:
    """The chance that each place is high risk the year after, for years past the training years.

    ``as_of`` are the rows of ``hindsight.as_of_labels``; one without a level is no case.  The
    split is by time, as a forecast must be judged: the classifier learns from the cases whose
    outcome was known by the cut-off year (``hindsight.cut_off_year``) and scores all later ones,
    also those whose outcome is still open.  No case sees a reading from after its own year.
    Without any known outcome there is nothing to learn from and the result is empty.

    ``as_of`` is read several times, so pass a stored table.
    """
    keys = list(keys)
    cases = m.complete_cases(hindsight.with_next_year(as_of, keys), FEATURES)
    cut_off = hindsight.cut_off_year(cases, train_percent)
    if cut_off is None:
        none = cases.where(F.lit(False)).withColumn("probability", F.lit(None).cast("double"))
        return none.select(*keys, "year", hindsight.RISK_NEXT_YEAR, "probability")
    learned = F.col("year") + 1 <= cut_off
    train = cases.where(learned & F.col(hindsight.RISK_NEXT_YEAR).isNotNull())
    # The default tolerance stops before the probabilities have settled to three decimals.
    model = m.fit_classifier(train, FEATURES, hindsight.RISK_NEXT_YEAR, tol=1e-10, maxIter=500)
    scored = m.score(model, cases.where(~learned))
    return scored.select(*keys, "year", hindsight.RISK_NEXT_YEAR, F.col("probability")[1].alias("probability"))


MONTH_FORECASTS_TABLE = "city_month_forecasts"


def next_month_forecasts(cases: DataFrame, keys, train_percent: int = 80) -> tuple[DataFrame, PipelineModel | None]:
    """Temperatures forecast by one linear model for all places, and that model.

    ``cases`` are the rows of ``panel.months_with_past``.  The model learns from the months up to
    the cut-off month, which holds the ``train_percent``-th percent of the cases with a temperature,
    and forecasts all later ones, also those without a reading.  What it sees of a month is from
    before that month.  Without any temperature there is no model and no forecast.

    ``cases`` is read several times, so pass a stored table.
    """
    known = cases.where(F.col("temperature").isNotNull())
    cut_off = hindsight.cut_off(known, F.col("month"), train_percent)
    columns = [*keys, "month", "last_year", "temperature"]
    if cut_off is None:
        return cases.where(F.lit(False)).select(*columns, F.lit(None).cast("double").alias("forecast")), None
    stages = [VectorAssembler(inputCols=list(PAST_COLUMNS), outputCol="_features"),
              LinearRegression(featuresCol="_features", labelCol="temperature", predictionCol="forecast")]
    model = Pipeline(stages=stages).fit(known.where(F.col("month") <= F.lit(cut_off)))
    return model.transform(cases.where(F.col("month") > F.lit(cut_off))).select(*columns, "forecast"), model
