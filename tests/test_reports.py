"""Approximate, sampled and preview queries, checked against exact counts."""

import math
import os

import pytest
from pyspark.sql import functions as F

from warmspell.operators import reports
from warmspell.operators.grains import CITY, COUNTRY, STATE
from warmspell.plans import layers
from warmspell.plans import queries as q


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _within_rank(values, v, q_, n):
    """Whether ``v`` is one of ``values`` and some rank of it lies within 0.01 n of q n."""
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and any(abs(r - q_ * n) <= 0.01 * n + 1 for r in ranks)


def test_anomaly_quantiles_within_rank_error(spark, odd):
    got = q.anomaly_quantiles(spark, odd).collect()
    for grain in (COUNTRY, STATE, CITY):
        values = sorted(r[0] for r in layers.gold_from_source(spark, odd, grain)
                        .filter(F.col("temperature_anomaly").isNotNull() & ~F.isnan("temperature_anomaly"))
                        .select("temperature_anomaly").collect())
        rows = [r for r in got if r.grain == grain.name]
        assert sorted(r.q for r in rows) == list(reports.QUANTILES)
        for r in rows:
            assert _within_rank(values, r.value, r.q, len(values)), (grain.name, r)


def test_yearly_median_within_rank_error(spark, odd):
    got = {r.year: r for r in q.approx_yearly_median_city_temperature(spark, odd).collect()}
    silver = layers.silver_from_source(spark, odd, CITY).filter(
        F.col("AverageTemperature").isNotNull() & ~F.isnan("AverageTemperature"))
    by_year = {}
    for r in silver.select(F.year("date").alias("y"), "AverageTemperature").collect():
        by_year.setdefault(r.y, []).append(r.AverageTemperature)
    assert got.keys() == by_year.keys()
    for year, values in by_year.items():
        values.sort()
        assert got[year].readings == len(values)
        assert _within_rank(values, got[year].median, 0.5, len(values))


def test_cities_per_country_within_five_percent(spark, odd):
    got = {r.country: r for r in q.approx_cities_per_country(spark, odd).collect()}
    exact = layers.silver_from_source(spark, odd, CITY).groupBy("country").agg(
        F.countDistinct("city").alias("cities"), F.count(F.lit(1)).alias("rows")).collect()
    assert {r.country for r in exact} == got.keys()
    for r in exact:
        assert got[r.country].rows == r.rows
        assert abs(got[r.country].cities - r.cities) <= max(1, math.ceil(0.05 * r.cities))


def test_sample_is_about_one_percent_of_silver(spark, odd):
    silver = layers.silver_from_source(spark, odd, CITY)
    n, k = silver.count(), q.sampled_city_preview(spark, odd).count()
    assert abs(k - 0.01 * n) < 6 * math.sqrt(0.01 * n)
    assert q.sampled_city_preview(spark, odd).subtract(silver).count() == 0


def test_table_preview_rows_come_from_silver(spark, odd):
    preview = q.table_preview(spark, odd)
    silver = layers.silver_from_source(spark, odd, COUNTRY)
    assert preview.count() == 5 and preview.columns == silver.columns
    assert preview.exceptAll(silver).count() == 0


def test_stress_grid_pivots_cells(spark, odd):
    gold = layers.gold_from_source(spark, odd, COUNTRY)
    grid = reports.stress_grid(gold, [2000, 2001]).collect()
    cells = {(r.country, r.year): r.high_climate_risk for r in gold.filter(F.col("year").isin(2000, 2001)).collect()}
    for r in grid:
        for y in (2000, 2001):
            assert r[str(y)] == cells.get((r.country, y))
