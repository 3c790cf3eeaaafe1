"""Labels without hindsight, and forecasts that learn from the past only."""

import math
import os
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_model import _newton_probabilities

from warmspell.operators import hindsight
from warmspell.plans import forecasts, layers
from warmspell.plans import queries as q
from warmspell.sources.readers import read_input

LEVELS = "country string, year int, avg_yearly_temperature double, high_climate_risk int"


def test_labels_equal_a_refit_on_the_readings_so_far(spark, data_root):
    source = os.path.join(data_root, "odd")
    readings = read_input(spark, source, "country_readings")
    labels = q.as_of_risk_labels(spark, source).collect()
    for year in (1790, 1877, 1950, 2013):
        past = readings.where(F.col("dt") < str(year + 1))
        refit = {r.country: r for r in layers.gold_country(layers.silver(past, layers.COUNTRY)).where(F.col("year") == year).collect()}
        got = {r.country: r for r in labels if r.year == year}
        assert got.keys() == refit.keys()
        for country, want in refit.items():
            close = lambda a, b: (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))
            assert close(got[country].baseline_as_of, want.historical_avg_temperature)
            assert close(got[country].anomaly_as_of, want.temperature_anomaly)
            assert got[country].risk_as_of == want.high_climate_risk


def test_missing_years_and_levels(spark):
    rows = [("a", 1900, 1.0, 0), ("a", 1901, None, 0), ("a", 1902, 4.0, 1), ("a", 1904, 9.0, 1), ("b", 1903, None, 0), (None, 1900, 2.0, 0)]
    labels = hindsight.as_of_labels(spark.createDataFrame(rows, LEVELS), ["country"])
    got = {(r.country, r.year): r[3:] for r in hindsight.with_next_year(labels, ["country"]).collect()}
    assert statistics.stdev([1, 4]) > 1.5 and statistics.stdev([1, 4, 9]) < 9 - 14 / 3
    assert got == {("a", 1900): (1.0, 0.0, 0, 0, 0), ("a", 1901): (1.0, None, 0, 0, 0), ("a", 1902): (2.5, 1.5, 0, 1, None),
                   ("a", 1904): (14 / 3, 9 - 14 / 3, 1, 1, None), ("b", 1903): (None, None, 0, 0, None), (None, 1900): (2.0, 0.0, 0, 0, None)}


@pytest.mark.parametrize("outcomes, want", [({1900: 8, 1901: 2}, 1901), ({1900: 7, 1901: 2, 1905: 1}, 1902), ({1900: 1}, 1901), ({}, None)])
def test_cut_off_year(spark, outcomes, want):
    rows = [(year, 0) for year, n in outcomes.items() for _ in range(n)] + [(1950, None)] * 9
    assert hindsight.cut_off_year(spark.createDataFrame(rows, "year int, risk_next_year int")) == want


def _cases(rows):
    """Country-years with a level, and next year's label where there is one."""
    risk = {(r.country, r.year): r.risk_as_of for r in rows}
    full = [r for r in rows if not any(x is None or math.isnan(x) for x in r[2:5])]
    return [(r, risk.get((r.country, r.year + 1))) for r in full]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecasts_equal_a_maximum_likelihood_fit(spark, data_root, size):
    source = os.path.join(data_root, size)
    cases = _cases(q.as_of_risk_labels(spark, source).collect())
    known = sorted(r.year + 1 for r, outcome in cases if outcome is not None)
    cut_off = known[math.ceil(0.8 * len(known)) - 1]
    features = lambda rows: np.array([[r.year, r.avg_yearly_temperature, r.baseline_as_of] for r in rows], float)
    train = [(r, outcome) for r, outcome in cases if outcome is not None and r.year + 1 <= cut_off]
    later = [(r, outcome) for r, outcome in cases if r.year + 1 > cut_off]
    want = _newton_probabilities(features([r for r, _ in train]), np.array([y for _, y in train], float), features([r for r, _ in later]))
    got = {(r.country, r.year): (r.risk_next_year, r.probability) for r in q.next_year_risk_forecast(spark, source).collect()}
    assert len(got) == len(later) > 0 and any(outcome is None for _, outcome in later)
    for (row, outcome), probability in zip(later, want):
        assert got[row.country, row.year][0] == outcome
        assert abs(got[row.country, row.year][1] - probability) < 1e-3


def test_no_forecasts_without_outcomes(spark):
    rows = spark.createDataFrame([("a", 1900, 1.0, 0), ("a", 1902, 2.0, 0)], LEVELS)
    found = forecasts.next_year_forecasts(hindsight.as_of_labels(rows, ["country"]), ["country"])
    assert found.columns == ["country", "year", "risk_next_year", "probability"] and found.count() == 0
