"""Hand-worked indicator cases and properties of the indicator operators."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from warmspell.operators import cleaning
from warmspell.operators.grains import CITY, COUNTRY, STATE
from warmspell.operators.indicators import ROLLING_LEVEL, attach_statistics, rolling_indicators, rolling_mean
from warmspell.plans import layers

COUNTRY_RAW = "dt string, AverageTemperature double, AverageTemperatureUncertainty double, Country string, Extra string"

# Monthly readings of four made-up countries plus three rows cleaning must drop.
YEARLY_ROWS = [
    ("2000-01-01", 9.0, "A"), ("2000-02-01", 11.0, "A"), ("2001-01-01", 10.0, "A"), ("2001-02-01", None, "A"),
    ("2002-01-01", 10.0, "A"), ("2003-01-01", 14.0, "A"), ("2004-01-01", None, "A"),
    ("2000-01-01", 1.0, "B"), ("2001-01-01", 2.0, "B"), ("2002-01-01", 3.0, "B"),
    ("1743-11-01", 5.5, "C"),
    ("2000-01-01", 10.0, "D"), ("2001-01-01", 10.0, "D"), ("2002-01-01", 10.0, "D"), ("2003-01-01", 6.0, "D"),
    (None, 99.0, "A"), ("junk", 99.0, "A"), ("2000-01-01", 99.0, None),
]


def _country_raw(spark, rows):
    return spark.createDataFrame([(d, t, 0.5, c, "x") for d, t, c in rows], COUNTRY_RAW)


def _by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_yearly_hand_worked(spark):
    silver = layers.silver(_country_raw(spark, YEARLY_ROWS), COUNTRY)
    assert silver.count() == 15
    assert "Extra" in silver.columns
    gold = _by_key(layers.gold_country(silver), "country", "year")
    assert len(gold) == 13
    a = {y: gold[("A", y)] for y in range(2000, 2005)}
    assert [a[y].avg_yearly_temperature for y in range(2000, 2004)] == [10, 10, 10, 14]
    assert a[2004].avg_yearly_temperature is None and a[2004].high_climate_risk == 0
    assert a[2000].historical_avg_temperature == 11 and math.isclose(a[2000].anomaly_stddev, 2)
    assert [a[y].high_climate_risk for y in range(2000, 2005)] == [0, 0, 0, 1, 0]
    b = [gold[("B", y)] for y in (2000, 2001, 2002)]
    assert [r.high_climate_risk for r in b] == [0, 0, 0] and math.isclose(b[0].anomaly_stddev, 1)
    c = gold[("C", 1743)]
    assert c.historical_avg_temperature == 5.5 and c.anomaly_stddev is None and c.high_climate_risk == 0
    d = [gold[("D", y)] for y in range(2000, 2004)]
    assert d[0].historical_avg_temperature == 9 and [r.high_climate_risk for r in d] == [0, 0, 0, 0]


def test_state_key_includes_country(spark):
    rows = [(d, t, 0.5, "North", c) for d, t, c in YEARLY_ROWS]
    raw = spark.createDataFrame(rows, "dt string, AverageTemperature double, AverageTemperatureUncertainty double, "
                                      "State string, Country string")
    state = _by_key(layers.gold_state(layers.silver(raw, STATE)), "country", "year")
    country = _by_key(layers.gold_country(layers.silver(_country_raw(spark, YEARLY_ROWS), COUNTRY)), "country", "year")
    assert state.keys() == country.keys()
    for k, r in country.items():
        assert state[k].high_climate_risk == r.high_climate_risk
        assert state[k].state == "North"


def test_equal_levels_compare_without_tolerance(spark):
    # Three levels of 0.7 give an anomaly near 1e-16 and a spread of 0 or near it.
    rows = [(f"{y}-01-01", 0.7, "E") for y in (2000, 2001, 2002)]
    gold = layers.gold_country(layers.silver(_country_raw(spark, rows), COUNTRY)).collect()
    for r in gold:
        assert abs(r.temperature_anomaly) < 1e-12 and r.anomaly_stddev < 1e-12
        assert r.high_climate_risk == int(r.temperature_anomaly > r.anomaly_stddev)


def test_nan_is_never_a_risk(spark):
    rows = [("2000-01-01", 1.0, "N"), ("2001-01-01", float("nan"), "N"), ("2002-01-01", 50.0, "N")]
    gold = layers.gold_country(layers.silver(_country_raw(spark, rows), COUNTRY)).collect()
    assert all(math.isnan(r.historical_avg_temperature) for r in gold)
    assert [r.high_climate_risk for r in gold] == [0, 0, 0]


def test_aggregate_and_window_forms_agree(spark, data_root):
    silver = layers.silver_from_source(spark, f"{data_root}/odd", STATE)
    w = _by_key(layers.gold_state(silver, "window"), "country", "state", "year")
    a = _by_key(layers.gold_state(silver, "aggregate"), "country", "state", "year")
    assert w.keys() == a.keys()
    for k, r in w.items():
        for c in ("historical_avg_temperature", "temperature_anomaly", "anomaly_stddev"):
            x, y = r[c], a[k][c]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)


CITY_SCHEMA = ("AverageTemperature double, AverageTemperatureUncertainty double, city string, country string, "
               "latitude string, longitude string, date date")


def _month(i, start=2000):
    return dt.date(start + i // 12, i % 12 + 1, 1)


def test_rolling_hand_worked(spark):
    rows = [(float(i + 1), 0.5, "Ramp", "X", "1N", "2E", _month(i)) for i in range(14)]
    rows += [(10.0, 0.1, "Gap", "X", None, None, dt.date(2000, 1, 1)), (20.0, 0.1, "Gap", "X", None, None, dt.date(2005, 1, 1))]
    rows += [(t, None, "Holes", "X", None, None, _month(i, 2001)) for i, t in enumerate([None, 4.0, None, 8.0])]
    out = rolling_indicators(spark.createDataFrame(rows, CITY_SCHEMA), CITY.keys).orderBy("city", "date").collect()
    by_city = {}
    for r in out:
        by_city.setdefault(r.city, []).append(r)
    ramp = by_city["Ramp"]
    assert [r[ROLLING_LEVEL] for r in ramp] == [1 + i / 2 for i in range(12)] + [7.5, 8.5]
    assert math.isclose(ramp[0].historical_avg_temperature, 4.357143, rel_tol=1e-6)
    assert math.isclose(ramp[0].anomaly_stddev, 2.273836, rel_tol=1e-6)
    assert [r.high_climate_risk for r in ramp] == [0] * 12 + [1, 1]
    assert [r[ROLLING_LEVEL] for r in by_city["Gap"]] == [10, 15]
    assert [r[ROLLING_LEVEL] for r in by_city["Holes"]] == [None, 4, 4, 6]
    assert [r.month for r in ramp[:3]] == [1, 2, 3] and ramp[-1].year == 2001


def _direct_rolling(df):
    order = [F.col("date"), F.col("AverageTemperature").asc_nulls_first(),
             F.col("AverageTemperatureUncertainty").asc_nulls_first(), F.col("latitude").asc_nulls_first(),
             F.col("longitude").asc_nulls_first()]
    return attach_statistics(rolling_mean(df, CITY.keys, order, "AverageTemperature"), CITY.keys, ROLLING_LEVEL)


def _none_first(t):
    return tuple((v is None, isinstance(v, float) and math.isnan(v), v if v is not None and v == v else 0) for v in t)


def _same(x, y):
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) and math.isnan(x):
        return isinstance(y, float) and math.isnan(y)
    return x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)


def _rows(df):
    cols = ["country", "city", "date", "AverageTemperature", "AverageTemperatureUncertainty", ROLLING_LEVEL,
            "historical_avg_temperature", "anomaly_stddev"]
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_none_first)


temps = st.one_of(st.none(), st.sampled_from([-3.5, 0.0, 1.25, 2.0, 7.75, 12.5]), st.just(float("nan")))
readings = st.lists(st.tuples(st.sampled_from(["P", "Q"]), st.integers(0, 30), temps, st.sampled_from([0.1, 0.2]),
                              st.integers(1, 14)), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings)
def test_collapsed_rolling_equals_direct_window(spark, sample):
    # Small made-up series with repeated rows (the last field is a copy count).
    rows = [(t, u, city, "Z", None, None, _month(m)) for city, m, t, u, copies in sample for _ in range(copies)]
    df = spark.createDataFrame(rows, CITY_SCHEMA)
    fast, direct = _rows(rolling_indicators(df, CITY.keys)), _rows(_direct_rolling(df))
    chunked = _rows(rolling_indicators(df, CITY.keys, copy_chunk=3))
    assert len(fast) == len(direct) == len(chunked) == len(rows)
    for a, b in list(zip(fast, direct)) + list(zip(chunked, direct)):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)


def test_cleaning_accepts_date_typed_months(spark):
    raw = spark.createDataFrame([(dt.date(2001, 2, 1), 1.0, None, "A"), (None, 2.0, None, "A")],
                                "dt date, AverageTemperature double, AverageTemperatureUncertainty double, Country string")
    assert cleaning.clean(raw, COUNTRY).count() == 1


def test_date_rule(spark):
    # Made-up month texts, several deliberately malformed.
    texts = ["\t2001-1-5 \u00a0\n", "2001", "2001-3", "2001-01-01T10:00", "2001-02-30", "31/12/1987", "", None, "19xx-06-01",
             "2003-13-01", "+2001-01-01", "20011-01-01", "n/a"]
    raw = spark.createDataFrame([(t, 1.0, None, "A") for t in texts], COUNTRY_RAW.rsplit(",", 1)[0])
    kept = sorted(r.date for r in cleaning.clean(raw, COUNTRY).collect())
    assert kept == [dt.date(2001, 1, 1), dt.date(2001, 1, 1), dt.date(2001, 1, 5), dt.date(2001, 3, 1)]


def test_large_copy_groups_expand_in_chunks(spark):
    # One made-up reading repeated 40 times among ordinary months, with a copy chunk of 3.
    rows = [(float(i % 7), 0.1, "Hot", "Z", None, None, _month(i)) for i in range(30)]
    rows += [(9.5, 0.1, "Hot", "Z", None, None, _month(12))] * 40
    rows += [(1.0, 0.1, "Cool", "Z", None, None, _month(i)) for i in range(5)]
    df = spark.createDataFrame(rows, CITY_SCHEMA)
    chunked, direct = _rows(rolling_indicators(df, CITY.keys, copy_chunk=3)), _rows(_direct_rolling(df))
    assert len(chunked) == len(direct) == len(rows)
    for a, b in zip(chunked, direct):
        for x, y in zip(a, b):
            assert (x is None and y is None) or x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)


def test_anomalies_sum_to_zero_per_place(spark, data_root):
    for grain, keys in ((COUNTRY, ["country"]), (STATE, ["country", "state"]), (CITY, ["country", "city"])):
        gold = layers.gold_from_source(spark, f"{data_root}/odd", grain)
        sums = gold.groupBy(*keys).agg(F.sum("temperature_anomaly").alias("s"),
                                       F.max(F.abs("historical_avg_temperature")).alias("b"),
                                       F.count("temperature_anomaly").alias("n")).collect()
        for r in sums:
            if r.n:
                assert abs(r.s) <= 1e-9 * max(1.0, r.b) * r.n, (grain.name, r)


def test_results_ignore_row_order_and_partitioning(spark, data_root):
    silver = layers.silver_from_source(spark, f"{data_root}/odd", CITY)
    shuffled = silver.orderBy(F.rand(11)).repartition(5)
    base = _rows(layers.gold_city(silver))
    other = _rows(layers.gold_city(shuffled))
    assert len(base) == len(other)
    assert all(all(_same(x, y) for x, y in zip(a, b)) for a, b in zip(base, other))
