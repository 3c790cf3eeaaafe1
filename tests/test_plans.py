"""Physical plans of the gold jobs: one scan of the stored cleaned table, no join,
no Python, and the pushed-down place filters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from warmspell.operators import model, quality, regions
from warmspell.operators.grains import CITY, COUNTRY, STATE
from warmspell.operators.panel import monthly_panel, months_with_past
from warmspell.plans import layers, models
from warmspell.sources.store import TableStore


@pytest.mark.parametrize("grain, build", [(COUNTRY, layers.gold_country), (STATE, layers.gold_state),
                                          (CITY, layers.gold_city)])
def test_gold_plan_scans_once_without_joins(spark, data_root, scratch, grain, build):
    store = TableStore(spark, scratch)
    store.overwrite(layers.silver_from_source(spark, f"{data_root}/sf0.001", grain), grain.silver_table)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = build(store.read(grain.silver_table))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 1
    assert "Join" not in plan and "Python" not in plan and "CartesianProduct" not in plan


def test_cleaning_pushes_place_filters_into_the_scan(spark, data_root):
    plan = layers.silver_from_source(spark, f"{data_root}/sf0.001", STATE)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(State)" in plan and "IsNotNull(Country)" in plan


def test_city_indicators_shuffle_and_sort_once(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = layers.gold_from_source(spark, f"{data_root}/sf0.001", CITY)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1


@pytest.fixture
def plan_of(spark):
    """The physical plan of a DataFrame, for tables too large to broadcast."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture
def silver(spark):
    """Cleaned readings of three cities over some years."""
    rows = [(float((7 * n + 3 * c) % 12 + n // 12), 0.5, f"city {c}", "land", f"{c}.5N", "3.5W", dt.date(1990 + n // 12, n % 12 + 1, 1))
            for c in range(3) for n in range(100)]
    return spark.createDataFrame(rows, "AverageTemperature double, AverageTemperatureUncertainty double, city string, country string, "
                                       "latitude string, longitude string, date date")


def test_coverage_merges_months_before_the_shuffle(silver, plan_of):
    plan = plan_of(quality.place_coverage(silver, CITY))
    assert "partial_bit_or" in plan[plan.rindex("Exchange "):]


def test_coverage_counts_months_across_spans(spark):
    days = [dt.date(1899, 12, 1), dt.date(1900, 1, 1), dt.date(1900, 1, 31), dt.date(1904, 12, 1), dt.date(1905, 1, 1), dt.date(1910, 3, 1)]
    silver = spark.createDataFrame([("a", "b", day, 1.0) for day in days], "country string, city string, date date, AverageTemperature double")
    row = quality.place_coverage(silver, CITY).first()
    assert (row.first_date, row.last_date, row.rows, row.missing_months) == (days[0], days[-1], 6, 10 * 12 + 4 - 5)


def test_coordinates_are_read_once_a_pair(silver, plan_of):
    plan = plan_of(regions.city_positions(silver))
    filters = [line for line in plan.splitlines() if " Filter " in line]
    assert filters and not any("regexp_extract" in line for line in filters)


def test_stored_split_is_not_hashed_again(spark, silver, scratch, plan_of):
    gold = layers.gold_city(silver)
    model.keyed_split(gold, ["country", "city", "year"]).write.parquet(f"{scratch}/gold")
    stored = spark.read.parquet(f"{scratch}/gold")
    found, again = (models.city_predictions(rows)[0] for rows in (stored, stored.drop("split")))
    assert "md5" not in plan_of(found) and "md5" in plan_of(again)
    keys = lambda rows: sorted((r.country, r.city, r.date, r.prediction) for r in rows.collect())
    assert keys(found) == keys(again)


def test_panel_of_a_long_table_is_dealt_once(silver, plan_of):
    cases = months_with_past(monthly_panel(silver, CITY.keys, tasks=13), CITY.keys)
    assert plan_of(cases).count("Exchange ") == 1 and cases.rdd.getNumPartitions() == 13
    whole = months_with_past(monthly_panel(silver, CITY.keys), CITY.keys)
    rounded = lambda df: df.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes])
    assert rounded(cases).exceptAll(rounded(whole)).isEmpty() and cases.count() == whole.count() > 0
