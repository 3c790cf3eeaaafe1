"""Indicators as they stood at the end of each year, without hindsight.

The gold tables measure every year against the place's whole history, so a label can rest on
readings that came later.  Here each year is measured against the years up to it only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warmspell.functions.labels import anomaly, risk_label
from warmspell.operators.indicators import LEVEL, RISK

BASELINE_AS_OF = "baseline_as_of"
ANOMALY_AS_OF = "anomaly_as_of"
RISK_AS_OF = "risk_as_of"
RISK_NEXT_YEAR = "risk_next_year"


def as_of_labels(gold: DataFrame, keys, level: str = LEVEL) -> DataFrame:
    """Yearly gold rows with the baseline, anomaly and label that the place had at that year's end.

    The baseline is the mean of the non-NULL levels up to and including the year.  The spread is
    that of the same levels around this one baseline, which is their own standard deviation.  Both
    are running aggregates over a place's years, updated row by row, so a place costs one pass; the
    calendar bounds its rows.  Years without a level keep a row, with a NULL anomaly and label 0.
    """
    keys = list(keys)
    so_far = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = gold.withColumns({BASELINE_AS_OF: F.avg(level).over(so_far), "_spread": F.stddev_samp(level).over(so_far)})
    out = out.withColumn(ANOMALY_AS_OF, anomaly(F.col(level), F.col(BASELINE_AS_OF)))
    out = out.withColumn(RISK_AS_OF, risk_label(F.col(ANOMALY_AS_OF), F.col("_spread")))
    return out.select(*keys, "year", level, BASELINE_AS_OF, ANOMALY_AS_OF, RISK_AS_OF, RISK)


def with_next_year(labels: DataFrame, keys) -> DataFrame:
    """Add ``risk_next_year``: the place's ``risk_as_of`` of the following year, NULL if it has no row."""
    years = Window.partitionBy(*keys).orderBy("year")
    follows = F.lead("year").over(years) == F.col("year") + 1
    return labels.withColumn(RISK_NEXT_YEAR, F.when(follows, F.lead(RISK_AS_OF).over(years)))


def cut_off_year(cases: DataFrame, train_percent: int = 80) -> int | None:
    """The least year by whose end at least ``train_percent`` of the known outcomes were known.

    ``cases`` have the ``year`` they were made in and ``risk_next_year``, known a year later.  Counts
    are added up over the calendar's years.  None if no outcome is known.
    """
    known = cases.where(F.col(RISK_NEXT_YEAR).isNotNull())
    return cut_off(known, F.col("year") + 1, train_percent)


def cut_off(rows: DataFrame, time: Column, percent: int):
    """The least ``time`` (a year or a month) such that at least ``percent`` of ``rows`` lie in or
    before it; None without rows."""
    counts = sorted(tuple(r) for r in rows.groupBy(time.alias("time")).count().collect())  # as many as the calendar has
    total, so_far = sum(n for _, n in counts), 0
    for at, n in counts:
        so_far += n
        if 100 * so_far >= percent * total:
            return at
    return None
