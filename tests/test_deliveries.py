"""CSV deliveries with the fields that break careless readers; all texts are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from warmspell.functions.numbers import is_unreadable, parse_number
from warmspell.operators import grains
from warmspell.plans.deliveries import UNREADABLE_TABLE, load_delivery, unreadable_numbers
from warmspell.sources.store import TableStore

GLOBAL = """dt,LandAverageTemperature,LandAverageTemperatureUncertainty,LandMaxTemperature,LandMaxTemperatureUncertainty,LandMinTemperature,LandMinTemperatureUncertainty,LandAndOceanAverageTemperature,LandAndOceanAverageTemperatureUncertainty
1900-01-01,1.5,0.1,,,,,#REF!,
"""
COUNTRY = """dt,AverageTemperature,AverageTemperatureUncertainty,Country
1900-01-01,n/a,n/a,"Bad, ""Upper""
Vale"
1900-02-01,,,  Norvale\x20
1900-02-01,,,  Norvale\x20
n/a,2.5,0.1,Norvale
1900-03-01,2.5,0.1,""
"""
STATE = """dt,AverageTemperature,AverageTemperatureUncertainty,State,Country
1900-01-01,-2.5e-1,0.1,Nord,Norvale
1900-01-01,1,2,,Norvale
"""
CITY = """dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude
1900-01-01,5d,0.1,Østby,Norvale,57.05N,10.33E
"""


def test_no_field_is_lost(spark, scratch):
    for name, text in (("global", GLOBAL), ("country", COUNTRY), ("state", STATE), ("city", CITY)):
        with open(f"{scratch}/{name}_readings.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    store = TableStore(spark, f"{scratch}/tables")
    day = lambda month: dt.date(1900, month, 1)
    got = sorted((tuple(r) for r in load_delivery(spark, scratch, store).collect()), key=repr)
    assert got == sorted([
        ("global_readings", None, None, day(1), 1.5, False), ("country_readings", 'Bad, "Upper"\nVale', None, day(1), None, True),
        *[("country_readings", "  Norvale ", None, day(2), None, False)] * 2, ("state_readings", "Norvale", "Nord", day(1), -0.25, False),
        ("city_readings", "Norvale", "Østby", day(1), None, True)], key=repr)
    assert {tuple(r) for r in store.read(UNREADABLE_TABLE).collect()} == {
        ("global_readings", "LandAndOceanAverageTemperature", "#REF!"), ("country_readings", "AverageTemperature", "n/a"),
        ("country_readings", "AverageTemperatureUncertainty", "n/a"), ("city_readings", "AverageTemperature", "5d")}
    bronze = store.read("bronze_land_temperatures_country")
    assert bronze.count() == 5 and {t for _, t in bronze.dtypes} == {"string"} and bronze.where("dt = 'n/a'").count() == 1
    assert dict(store.read("silver_land_temperatures_country").dtypes)["AverageTemperature"] == "double"


@pytest.mark.parametrize("text, want", [("1.5", 1.5), (" -3. ", -3.0), (".5", 0.5), ("1e3", 1000.0), ("0x1p3", None), ("5d", None), ("1,5", None), ("", None), (None, None)])
def test_numbers(spark, text, want):
    row = spark.createDataFrame([(text,)], "t string").select(parse_number(F.col("t")), is_unreadable(F.col("t"))).first()
    assert tuple(row) == (want, text is not None and want is None)


def test_records_without_unreadable_numbers_are_passed_over_first(spark):
    columns = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude", "Longitude"]
    rows = [("1900-01-01", "1.5", " 2 ", "a", "b", None, None), ("1900-02-01", "n/a", None, "a", "b", None, None), ("1900-03-01", "1.5\n", "5d", "a", "b", None, None)]
    found = unreadable_numbers(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), grains.CITY)
    assert sorted((r.column, r.text) for r in found.collect()) == [("AverageTemperature", "n/a"), ("AverageTemperatureUncertainty", "5d")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert " OR " in plan[plan.rindex("Filter "):].split("size(filter(")[0]
