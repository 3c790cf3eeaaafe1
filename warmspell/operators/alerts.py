"""Published city months that are unusually warm for their city and season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmspell.functions.labels import anomaly, risk_label
from warmspell.operators import revisions as rev
from warmspell.operators.indicators import ANOMALY, BASELINE, SPREAD

ALERT_COLUMNS = ("country", "city", "date", "issued_at", "AverageTemperature", BASELINE, ANOMALY, SPREAD)


def month_norms(silver_city: DataFrame, value: str = "AverageTemperature") -> DataFrame:
    """Mean and sample standard deviation of each city's readings by month of the year."""
    used = silver_city.where(F.col(value).isNotNull() & ~F.isnan(value))
    return used.groupBy("country", "city", F.month("date").alias("season")).agg(
        F.avg(value).alias(BASELINE), F.stddev_samp(value).alias(SPREAD))


def judged_months(revisions: DataFrame, norms: DataFrame) -> DataFrame:
    """The message that counts for each new city month, beside the norm of its city and season.

    Months that are not warm are kept too: a later message may withdraw an alert, and an earlier
    one that arrives late must not raise it again.
    """
    found = rev.winners(revisions).where(F.col("date") >= F.lit(rev.NEW_MONTHS_FROM).cast("date"))
    return found.withColumn("season", F.month("date")).join(norms, ["country", "city", "season"], "left").select(
        "Country", "City", "date", "issued_at", "revision_id", "AverageTemperature", BASELINE, SPREAD)


def warm_alerts(judged: DataFrame) -> DataFrame:
    """The judged months that are above their norm by more than its standard deviation."""
    above = judged.withColumn(ANOMALY, anomaly(F.col("AverageTemperature"), F.col(BASELINE)))
    return above.where(risk_label(F.col(ANOMALY), F.col(SPREAD)) == 1).select(
        F.col("Country").alias("country"), F.col("City").alias("city"), *ALERT_COLUMNS[2:])
