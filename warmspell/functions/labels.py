"""The anomaly and the high-risk label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def anomaly(level: Column, baseline: Column) -> Column:
    """Signed difference of a level from the place's baseline."""
    return level - baseline


def risk_label(anomaly_col: Column, spread: Column) -> Column:
    """1 when the anomaly exceeds one standard deviation, strictly; otherwise 0.

    Cold anomalies, equality and a NULL on either side give 0.  Spark orders NaN
    above every number, so NaN is excluded explicitly: it is never greater.
    """
    warm = (anomaly_col > spread) & ~F.isnan(anomaly_col) & ~F.isnan(spread)
    return F.when(warm, F.lit(1)).otherwise(F.lit(0)).cast("int")
