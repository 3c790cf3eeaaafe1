"""Versions of readings, confidence in labels, and forecasts of the next month."""

import datetime as dt
import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F
from warmspell.operators import confidence
from warmspell.operators.grains import CITY
from warmspell.operators.panel import monthly_panel, months_with_past
from warmspell.plans import forecasts, layers
from warmspell.plans import queries as q

MONTHS = "country string, city string, date date, AverageTemperature double"
READINGS = "country string, date date, AverageTemperature double, AverageTemperatureUncertainty double"


def test_label_confidence_against_redrawn_labels(spark):
    levels = [(1.0, 0.5), (1.6, 2.0), (2.4, None), (3.1, 1.0), (0.2, -1.0), (2.7, 0.8)]
    rows = [("a", dt.date(1900 + n, m, 1), t + m / 10, u) for n, (t, u) in enumerate(levels) for m in (1, 2)]
    rows += [("a", dt.date(1950, 1, 1), None, 3.0)] + [("exact", d, t, 0.0) for _, d, t, _ in rows] + [("single", dt.date(1900, 1, 1), 1.0, 1.0)]
    silver = spark.createDataFrame(rows, READINGS)
    got = {(r.country, r.year): r for r in confidence.risk_confidence(silver, ["country"]).collect()}
    gold = {(r.country, r.year): r.high_climate_risk for r in layers.gold_country(silver).collect()}
    assert {k: r.high_climate_risk for k, r in got.items()} == gold
    assert all(r.risk_probability == r.high_climate_risk for k, r in got.items() if k[0] != "a")
    assert got["a", 1950].risk_probability == 0

    chance, hits, rounds = random.Random(3), [0] * len(levels), 20_000
    for _ in range(rounds):
        drawn = [statistics.fmean(chance.gauss(t + m / 10, max(u or 0, 0) / 1.96) for m in (1, 2)) for t, u in levels]
        mean, spread = statistics.fmean(drawn), statistics.stdev(drawn)
        hits = [h + (x - mean > spread) for h, x in zip(hits, drawn)]
    for n, h in enumerate(hits):
        assert abs(got["a", 1900 + n].risk_probability - h / rounds) < 0.025


def test_what_is_known_before_each_month(spark):
    read = {(2000 + n // 12, n % 12 + 1): float(n % 12 + (n // 12) ** 2) for n in range(30) if n != 20}
    rows = [("a", "b", dt.date(y, m, 1), t) for (y, m), t in read.items()]
    cases = months_with_past(monthly_panel(spark.createDataFrame(rows, MONTHS), CITY.keys), CITY.keys).collect()
    before = lambda y, m: [read[k] for k in read if k[1] == m and k[0] < y]
    assert sorted((r.month.year, r.month.month) for r in cases) == [(2000 + n // 12, n % 12 + 1) for n in range(12, 31)]
    for r in cases:
        y, m = r.month.year, r.month.month
        assert (r.last_year, r.temperature) == (read[y - 1, m], read.get((y, m)))
        assert math.isclose(r.usual, statistics.fmean(before(y, m)))
        last = (y, m - 1) if m > 1 else (y - 1, 12)
        known = last in read and before(*last)
        assert math.isclose(r.last_departure, read[last] - statistics.fmean(before(*last)) if known else 0.0, abs_tol=1e-12)


def test_forecasts_beat_last_year_and_see_no_later_month(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    rows = {(r.country, r.city, r.month): r for r in q.city_month_forecast(spark, source).collect()}
    known = [r for r in rows.values() if r.temperature is not None]
    error = lambda column: math.sqrt(statistics.fmean((r[column] - r.temperature) ** 2 for r in known))
    assert len(known) < len(rows) and error("forecast") < 0.9 * error("last_year")

    # Other readings from a month after the cut-off on leave that month's and earlier forecasts alone.
    at = sorted({k[2] for k in rows})[len({k[2] for k in rows}) // 2]
    silver = layers.silver_from_source(spark, source, CITY)
    changed = silver.withColumn("AverageTemperature", F.when(F.col("date") >= F.lit(at), F.col("AverageTemperature") * 3 - 7).otherwise(F.col("AverageTemperature")))
    cases = months_with_past(monthly_panel(changed, CITY.keys), CITY.keys)
    again = {(r.country, r.city, r.month): r.forecast for r in forecasts.next_month_forecasts(cases, CITY.keys)[0].collect()}
    assert again.keys() == rows.keys()
    assert all(math.isclose(again[k], r.forecast, rel_tol=1e-6, abs_tol=1e-6) for k, r in rows.items() if k[2] <= at)


def test_nothing_to_learn_from(spark):
    cases = months_with_past(monthly_panel(spark.createDataFrame([], MONTHS), CITY.keys), CITY.keys)
    found, model = forecasts.next_month_forecasts(cases, CITY.keys)
    assert found.isEmpty() and model is None
    assert confidence.risk_confidence(spark.createDataFrame([], READINGS), ["country"]).isEmpty()
