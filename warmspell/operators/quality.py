"""Checks on the cleaned readings: repeated months and series coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmspell.operators.grains import Grain

# Months whose presence one 64-bit integer records: five years.
MASK_MONTHS = 60


def _place(grain: Grain):
    return (F.col(grain.place) if grain.place else F.lit(None).cast("string")).alias("place")


def duplicate_readings(silver: DataFrame, grain: Grain, value: str = "AverageTemperature") -> DataFrame:
    """Place-months reported by two or more cleaned rows, with how many distinct
    non-NULL temperatures the copies carry (0 when all are NULL)."""
    return (silver.groupBy(F.col("country"), _place(grain), F.col("date"))
                  .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.col(value)).alias("distinct_values"))
                  .filter(F.col("copies") >= 2)
                  .select(F.lit(grain.source).alias("source"), "country", "place", "date", "copies", "distinct_values"))


def place_coverage(silver: DataFrame, grain: Grain, value: str = "AverageTemperature") -> DataFrame:
    """Per place: first and last date, rows, readings, and calendar months between
    the first and last month (inclusive) that have no row.

    Rows are first reduced to one per place and five years, with a bit for each month
    that has a row.  Those bits merge on the map side, so months are not shuffled.
    """
    month = F.year("date") * 12 + F.month("date")
    present = F.call_function("shiftleft", F.lit(1).cast("long"), month % MASK_MONTHS)
    spans = (silver.groupBy(F.col("country"), _place(grain), F.floor(month / MASK_MONTHS).alias("_span"))
                   .agg(F.min("date").alias("_first"), F.max("date").alias("_last"), F.bit_or(present).alias("_present"),
                        F.count(F.lit(1)).alias("_rows"), F.count(F.col(value)).alias("_readings")))
    per_place = (spans.groupBy("country", "place")
                       .agg(F.min("_first").alias("first_date"), F.max("_last").alias("last_date"),
                            F.sum("_rows").alias("rows"), F.sum("_readings").alias("readings"),
                            F.sum(F.bit_count("_present")).alias("_months")))
    span = (F.months_between(F.trunc("last_date", "month"), F.trunc("first_date", "month")).cast("long") + 1)
    return per_place.select(F.lit(grain.source).alias("source"), "country", "place", "first_date", "last_date",
                            "rows", "readings", (span - F.col("_months")).alias("missing_months"))
