"""How sure a risk label is, given the uncertainty that each reading comes with."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmspell.operators.indicators import LEVEL, RISK, attach_statistics

# An uncertainty is the half-width of a 95% interval: this many standard deviations.
HALF_WIDTH = 1.96
# Histories drawn for each place: a probability is off by 0.005 at most, as a standard deviation.
DRAWS = 10_000
DRAWS_AT_ONCE = 1_000


def yearly_levels_with_error(silver: DataFrame, keys, value: str = "AverageTemperature",
                             uncertainty: str = "AverageTemperatureUncertainty") -> DataFrame:
    """Yearly means and their standard error (``level_error``), from the readings' own uncertainties.

    The errors of different readings are independent.  A NULL, NaN or negative uncertainty counts as 0.
    """
    spread = F.when((F.col(uncertainty) > 0) & ~F.isnan(uncertainty), F.col(uncertainty) / HALF_WIDTH).otherwise(0.0)
    used = F.col(value).isNotNull()
    return silver.groupBy(*keys, F.year("date").cast("int").alias("year")).agg(
        F.avg(value).alias(LEVEL),
        F.try_divide(F.sqrt(F.sum(F.when(used, spread * spread))), F.count(value)).alias("level_error"))


def label_probabilities(levels: np.ndarray, errors: np.ndarray, seed: int, draws: int = DRAWS) -> np.ndarray:
    """The share of drawn histories in which each year is above the mean by more than the spread."""
    random, warm, done = np.random.default_rng(seed), np.zeros(len(levels)), 0
    while done < draws:
        n = min(DRAWS_AT_ONCE, draws - done)
        drawn = levels + errors * random.standard_normal((n, len(levels)))
        anomaly = drawn - drawn.mean(axis=1, keepdims=True)
        warm += (anomaly > anomaly.std(axis=1, ddof=1, keepdims=True)).sum(axis=0)
        done += n
    return warm / draws


def risk_confidence(silver: DataFrame, keys) -> DataFrame:
    """``risk_probability`` beside each yearly risk label: the chance of a high-risk label if every
    reading were drawn anew from its normal distribution.

    A year's level, the place's baseline and its spread all follow the draw, so the chance is found
    by simulation, a place at a time over its yearly levels; the calendar bounds their number.  The
    numbers drawn depend on the place's name only.  Years without readings get 0, and exact readings
    leave the label as it is.
    """
    keys = list(keys)
    labelled = attach_statistics(yearly_levels_with_error(silver, keys), keys).select(*keys, "year", RISK, LEVEL, "level_error")

    def simulate(years: pd.DataFrame) -> pd.DataFrame:
        years = years.sort_values("year", ignore_index=True)
        # Arrow turns a NULL level into NaN, as is a level with a NaN reading; its history has no label either way.
        known = years["known"].to_numpy()
        levels, errors = years.loc[known, LEVEL].to_numpy(float), years.loc[known, "level_error"].to_numpy(float)
        chance = np.zeros(len(years))
        if not errors.any():
            chance[:] = years[RISK]
        elif len(levels) > 1:
            chance[known] = label_probabilities(levels, errors, zlib.crc32(repr([str(years[k][0]) for k in keys]).encode()))
        return years[[*keys, "year", RISK]].assign(risk_probability=chance)

    fields = {f.name: f.dataType.simpleString() for f in labelled.schema.fields}
    schema = ", ".join(f"`{c}` {fields[c]}" for c in [*keys, "year", RISK]) + ", risk_probability double"
    return labelled.withColumn("known", F.col(LEVEL).isNotNull()).groupBy(*keys).applyInPandas(simulate, schema)
