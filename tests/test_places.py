"""Spellings of place names, gapless months, grid cells and trends on small invented rows."""

import datetime as dt
import math

import pytest
from comparing import diff_rows
from pyspark.sql import functions as F

from warmspell.operators import names, regions
from warmspell.operators.grains import CITY, COUNTRY, STATE
from warmspell.operators.panel import monthly_panel
from warmspell.plans import layers

READINGS = "AverageTemperature double, country string"


def _readings(spark, columns, rows):
    return spark.createDataFrame([(1.0, *r) for r in rows], f"{READINGS}{''.join(f', {c} string' for c in columns)}")


def test_alike_names_get_the_most_used_spelling(spark):
    countries = _readings(spark, [], [("Østra",)] * 3 + [("ØSTRA",)] * 3 + [("Ostra",), (" Østra\n",)])
    states = _readings(spark, ["state"], [("Østra", "Nord")] * 2 + [("østra", " nord"), ("Ostra", "nord"), ("ØSTRA", "No rd")])
    cities = _readings(spark, ["city"], [("Østra", "b"), ("ØSTRA", "B"), ("Ostra", "B"), ("Ostra", "b\t")])
    silver = [(COUNTRY, countries), (STATE, states), (CITY, cities)]
    chosen = names.choose_spellings(names.count_spellings(silver))
    got = {(r.source, r.country, r.place): (r.repaired_country, r.repaired_place, r.rows) for r in chosen.collect()}
    assert got == {
        ("country_readings", "Østra", None): ("Østra", None, 3), ("country_readings", "ØSTRA", None): ("Østra", None, 3),
        ("country_readings", " Østra\n", None): ("Østra", None, 1), ("country_readings", "Ostra", None): ("Ostra", None, 1),
        ("state_readings", "Østra", "Nord"): ("Østra", "Nord", 2), ("state_readings", "østra", " nord"): ("Østra", "Nord", 1),
        ("state_readings", "ØSTRA", "No rd"): ("Østra", "No rd", 1), ("state_readings", "Ostra", "nord"): ("Ostra", "nord", 1),
        ("city_readings", "Østra", "b"): ("Østra", "B", 1), ("city_readings", "ØSTRA", "B"): ("Østra", "B", 1),
        ("city_readings", "Ostra", "B"): ("Ostra", "B", 1), ("city_readings", "Ostra", "b\t"): ("Ostra", "B", 1)}


def test_repairing_twice_changes_nothing(spark, data_root):
    silver = [(g, layers.silver_from_source(spark, f"{data_root}/odd", g)) for g in (COUNTRY, STATE, CITY)]
    chosen = names.choose_spellings(names.count_spellings(silver)).cache()
    repaired = [(g, names.respell(rows, chosen, g).cache()) for g, rows in silver]
    changed = 0
    for (g, before), (_, after) in zip(silver, repaired):
        others = [c for c in before.columns if c not in g.keys]
        assert after.columns == before.columns and diff_rows(before.select(others).collect(), after.select(others).collect()) == []
        changed += after.select(*g.keys).distinct().count() < before.select(*g.keys).distinct().count()
    assert changed > 0
    again = names.choose_spellings(names.count_spellings(repaired))
    assert again.where(~F.col("country").eqNullSafe(F.col("repaired_country")) | ~F.col("place").eqNullSafe(F.col("repaired_place"))).count() == 0


def test_panel_fills_gaps_from_other_years(spark):
    day = lambda year, month, d=1: dt.date(year, month, d)
    nan = float("nan")
    rows = [("a", day(2000, 11), 4.0), ("a", day(2000, 11, 20), 6.0), ("a", day(2000, 11), 5.0), ("a", day(2001, 2), None), ("a", day(2001, 11), 9.0),
            ("a", day(2002, 11), nan), ("b", day(2001, 5), None), (None, day(2001, 5), 1.0)]
    got = {(r.city, r.month): (r.readings, r.temperature) for r in monthly_panel(spark.createDataFrame(
        rows, "city string, date date, AverageTemperature double"), ["city"]).collect()}
    assert len(got) == 25 + 1 + 1
    assert got["a", day(2000, 11)] == (3, 5.0) and got["a", day(2001, 11)] == (1, 9.0)
    assert got["a", day(2002, 11)] == (0, 7.0)  # each year counts once
    assert got["a", day(2001, 2)] == got["a", day(2000, 12)] == got["b", day(2001, 5)] == (0, None)
    assert got[None, day(2001, 5)] == (1, 1.0)


@pytest.mark.parametrize("text, lat, lon", [("57.05N", 57.05, None), ("0S", 0.0, None), ("90N", 90.0, None), ("90.1S", None, None), ("180E", None, 180.0),
                                            ("12.5W", None, -12.5), ("-5N", None, None), ("5", None, None), (" 5N", None, None), ("N", None, None), (None, None, None)])
def test_coordinates(spark, text, lat, lon):
    row = spark.createDataFrame([(text,)], "t string").select(regions.latitude(F.col("t")), regions.longitude(F.col("t"))).first()
    assert tuple(row) == (lat, lon)


def test_cells_at_the_pole_and_the_meridian(spark):
    positions = spark.createDataFrame([("x", "a", "90N", "180E"), ("x", "b", "0.1S", "179.9E"), ("x", "c", "0N", "180W")],
                                      "country string, city string, latitude string, longitude string")
    levels = spark.createDataFrame([("x", c, 2000, 1.5, 1, n) for c, n in (("a", 3), ("b", 1), ("c", 1), ("d", 2))] + [("x", "a", 2000, None, 0, 5)],
                                   "country string, city string, year int, temperature_anomaly double, high_climate_risk int, copies long")
    got = {(r.lat_cell, r.lon_cell): (r.cities, r.readings, r.risk_readings, r.avg_anomaly) for r in regions.stress_map(levels, positions).collect()}
    assert got == {(85, -180): (1, 8, 3, 1.5), (-5, 175): (1, 1, 1, 1.5), (0, -180): (1, 1, 1, 1.5), (None, None): (1, 2, 2, 1.5)}


def test_slopes_do_not_depend_on_the_offset(spark):
    levels = [(offset, year, offset + 0.013 * (year - 1880) + (year % 3) * 0.1) for offset in (0.0, 1e7) for year in range(1870, 2013, 2)]
    rows = levels + [(5.0, 1990, 1.0), (6.0, 1990, float("nan")), (7.0, 1870, 1.0)]
    got = {r.place: (r.years, r.degrees_per_decade) for r in regions.warming_rates(
        spark.createDataFrame(rows, "place double, year int, avg_yearly_temperature double"), ["place"]).collect()}
    assert got.keys() == {0.0, 1e7, 5.0} and got[5.0] == (1, None) and got[0.0][0] == 67
    assert math.isclose(got[0.0][1], got[1e7][1], rel_tol=1e-6) and 0.12 < got[0.0][1] < 0.14
