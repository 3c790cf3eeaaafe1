"""Silver cleaning: parse the month, drop rows without a valid date or place,
lower-case the place columns; plus the quarantine of dropped rows and a count
of what cleaning did.

Cleaning never trims, case-folds or de-duplicates names or rows and never
filters temperatures: a NULL reading is kept, and repeated rows stay repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmspell.functions.dates import date_of, normalize_date
from warmspell.operators.grains import Grain


def require_not_null(df: DataFrame, cols) -> DataFrame:
    """Keep rows where every column in ``cols`` is non-NULL.

    Written as one conjunction of ``IS NOT NULL`` tests so Catalyst pushes it
    into the file scan.
    """
    if not cols:
        return df
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def standardize_names(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename the raw place and coordinate columns; other columns are untouched."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def clean(raw: DataFrame, grain: Grain, dt: str = "dt") -> DataFrame:
    """The silver rows of one raw input.

    One row per raw row with a valid date and non-NULL required names; ``dt``
    becomes ``date`` (appended last), the place columns are renamed and every
    other column passes through unchanged.
    """
    kept = require_not_null(normalize_date(raw, dt, "date"), ("date",) + grain.required)
    return standardize_names(kept, grain.renames)


def _rejection_reason(raw: DataFrame, grain: Grain, dt: str) -> Column:
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in grain.required], F.lit(False))
    return (F.when(date_of(raw, dt).isNull(), F.lit("invalid_date"))
             .when(missing, F.lit("missing_place")))


def rejected(raw: DataFrame, grain: Grain, dt: str = "dt") -> DataFrame:
    """Every raw row that ``clean`` drops, with the reason, so nothing vanishes.

    ``reason`` is ``invalid_date`` when the month is not a valid date, else
    ``missing_place``.  Columns: source, reason, dt, country, place, temperature.
    """
    place = grain.raw_place
    return (raw.withColumn("reason", _rejection_reason(raw, grain, dt))
               .filter(F.col("reason").isNotNull())
               .select(F.lit(grain.source).alias("source"),
                       "reason",
                       F.col(dt).cast("string").alias("dt"),
                       (F.col("Country") if grain.raw_country else F.lit(None).cast("string")).alias("country"),
                       (F.col(place) if place else F.lit(None).cast("string")).alias("place"),
                       F.col(grain.reading).try_cast("double").alias("temperature")))


def cleaning_counts(raw: DataFrame, grain: Grain, dt: str = "dt") -> DataFrame:
    """One row for one raw input: rows read, kept, dropped per reason, and kept
    rows whose temperature is NULL.  A single partially-aggregated pass."""
    reason = _rejection_reason(raw, grain, dt)
    kept = reason.isNull()
    return (raw.select(reason.alias("reason"), kept.alias("kept"), F.col(grain.reading).try_cast("double").isNull().alias("no_temp"))
               .agg(F.count(F.lit(1)).alias("rows_read"),
                    F.count_if(F.col("kept")).alias("rows_kept"),
                    F.count_if(F.col("reason") == "invalid_date").alias("invalid_date"),
                    F.count_if(F.col("reason") == "missing_place").alias("missing_place"),
                    F.count_if(F.col("kept") & F.col("no_temp")).alias("null_temperature"))
               .select(F.lit(grain.source).alias("source"), "rows_read", "rows_kept", "invalid_date",
                       "missing_place", "null_temperature"))
