"""Raw inputs read as CSV with declared types, and extra columns passing through."""

import os

from pyspark.sql import functions as F

from comparing import diff_rows
from warmspell.operators.cleaning import cleaning_counts
from warmspell.operators.grains import CITY, COUNTRY
from warmspell.plans import layers
from warmspell.sources.readers import read_csv, read_input
from warmspell.sources.schemas import CITY_READINGS


def test_csv_input_reads_like_parquet(spark, data_root, scratch):
    parquet = read_input(spark, f"{data_root}/odd", "city_readings")
    (parquet.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("nullValue", "\\N")
            .csv(f"{scratch}/city_readings.csv"))
    from_csv = read_input(spark, scratch, "city_readings", fmt="csv", options={"nullValue": "\\N"})
    assert from_csv.schema == parquet.schema
    assert diff_rows(from_csv.collect(), parquet.collect()) == []
    assert diff_rows(layers.silver(from_csv, CITY).collect(), layers.silver(parquet, CITY).collect()) == []


def test_declared_types_and_extra_columns(spark, scratch):
    path = os.path.join(scratch, "extra.csv")
    # Made-up readings: invented place names, one malformed temperature and an extra column.
    with open(path, "w", encoding="utf-8") as out:
        out.write("dt,AverageTemperature,City,Country,Note\n2001-01-01,1.5,Åby,Nørland,keep me\n2001-02-01,oops,Åby,Nørland,x\n")
    df = read_csv(spark, path, CITY_READINGS)
    rows = df.orderBy("dt").collect()
    assert dict(df.dtypes)["AverageTemperature"] == "double" and "Note" in df.columns
    assert [r.AverageTemperature for r in rows] == [1.5, None]
    assert rows[0].Note == "keep me" and rows[0].Latitude is None
    assert layers.silver(df, CITY).filter(F.col("Note") == "keep me").count() == 1


def test_csv_without_schema_infers_types(spark, scratch):
    path = os.path.join(scratch, "inferred.csv")
    # Made-up readings for two invented countries.
    with open(path, "w", encoding="utf-8") as out:
        out.write("dt,AverageTemperature,Country\n2001-01-01,1.5,A\n2001-02-01,2.25,B\n")
    df = read_csv(spark, path)
    assert dict(df.dtypes)["AverageTemperature"] == "double"
    assert dict(df.dtypes)["dt"] in ("date", "string", "timestamp")
    assert layers.silver(df, COUNTRY).count() == 2


def test_unreadable_csv_values_stay_in_bronze(spark, scratch):
    # Made-up readings, one with a malformed temperature.
    with open(os.path.join(scratch, "country_readings.csv"), "w", encoding="utf-8") as out:
        out.write("dt,AverageTemperature,AverageTemperatureUncertainty,Country\n2001-01-01,oops,0.5,A\n2001-02-01,2.25,0.5,B\n")
    bronze = layers.raw(spark, scratch, COUNTRY, "csv")
    assert sorted(r.AverageTemperature for r in bronze.collect()) == ["2.25", "oops"]
    assert {r.country: r.AverageTemperature for r in layers.silver(bronze, COUNTRY).collect()} == {"A": None, "B": 2.25}
    assert cleaning_counts(bronze, COUNTRY).first().null_temperature == 1
