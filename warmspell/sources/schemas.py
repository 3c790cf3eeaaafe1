"""Declared schemas of the raw inputs.

Reading with a declared schema skips the inference pass over the files and
pins the types, so a malformed month stays a string instead of turning the
whole column into text.  Column names keep the source files' spelling.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType


def _fields(*pairs):
    return StructType([StructField(name, kind, True) for name, kind in pairs])


GLOBAL_READINGS = _fields(
    ("dt", StringType()),
    ("LandAverageTemperature", DoubleType()),
    ("LandAverageTemperatureUncertainty", DoubleType()),
    ("LandMaxTemperature", DoubleType()),
    ("LandMaxTemperatureUncertainty", DoubleType()),
    ("LandMinTemperature", DoubleType()),
    ("LandMinTemperatureUncertainty", DoubleType()),
    ("LandAndOceanAverageTemperature", DoubleType()),
    ("LandAndOceanAverageTemperatureUncertainty", DoubleType()),
)

COUNTRY_READINGS = _fields(
    ("dt", StringType()),
    ("AverageTemperature", DoubleType()),
    ("AverageTemperatureUncertainty", DoubleType()),
    ("Country", StringType()),
)

STATE_READINGS = _fields(
    ("dt", StringType()),
    ("AverageTemperature", DoubleType()),
    ("AverageTemperatureUncertainty", DoubleType()),
    ("State", StringType()),
    ("Country", StringType()),
)

CITY_READINGS = _fields(
    ("dt", StringType()),
    ("AverageTemperature", DoubleType()),
    ("AverageTemperatureUncertainty", DoubleType()),
    ("City", StringType()),
    ("Country", StringType()),
    ("Latitude", StringType()),
    ("Longitude", StringType()),
)

CITY_REVISIONS = StructType(
    [StructField("revision_id", LongType(), True), StructField("issued_at", TimestampType(), True)]
    + list(CITY_READINGS.fields)
)

# Input table name -> declared schema.
INPUT_SCHEMAS = {
    "global_readings": GLOBAL_READINGS,
    "country_readings": COUNTRY_READINGS,
    "state_readings": STATE_READINGS,
    "city_readings": CITY_READINGS,
    "city_revisions": CITY_REVISIONS,
}
