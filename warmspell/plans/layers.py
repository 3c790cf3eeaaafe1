"""The bronze -> silver -> gold layers as DataFrame functions.

Each function takes and returns DataFrames, so a caller can run one layer on
its own, chain them lazily, or store every layer with ``TableStore``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warmspell.operators import cleaning
from warmspell.operators.grains import CITY, COUNTRY, GLOBAL, GRAINS, STATE, Grain
from warmspell.operators.indicators import rolling_indicators, tasks_for, yearly_indicators
from warmspell.sources.readers import convert, input_path, read_csv_text, read_input
from warmspell.sources.schemas import INPUT_SCHEMAS


def raw(spark: SparkSession, source_dir: str, grain: Grain, fmt: str = "parquet") -> DataFrame:
    """The raw input of ``grain`` as it is; values of a CSV file stay text."""
    if fmt == "csv":
        return read_csv_text(spark, input_path(source_dir, grain.source, fmt))
    return read_input(spark, source_dir, grain.source, fmt)


def silver(raw_df: DataFrame, grain: Grain) -> DataFrame:
    """Cleaned rows of one input, with its declared types (see ``operators.cleaning.clean``)."""
    return cleaning.clean(convert(raw_df, INPUT_SCHEMAS[grain.source]), grain)


def gold_country(silver_country: DataFrame, method: str = "window") -> DataFrame:
    """Yearly indicators per country."""
    return yearly_indicators(silver_country, COUNTRY.keys, "AverageTemperature", method)


def gold_state(silver_state: DataFrame, method: str = "window") -> DataFrame:
    """Yearly indicators per ``(country, state)``."""
    return yearly_indicators(silver_state, STATE.keys, "AverageTemperature", method)


def gold_city(silver_city: DataFrame, tasks: int | None = None, dealt: bool = False) -> DataFrame:
    """Per-reading indicators per ``(country, city)`` on the trailing 12-reading mean."""
    return rolling_indicators(silver_city, CITY.keys, "AverageTemperature", tasks=tasks, dealt=dealt)


def gold_city_levels(silver_city: DataFrame, expand: bool = True, tasks: int | None = None) -> DataFrame:
    """City indicators for consumers that need no uncertainty or coordinates.

    Only (country, city, date, AverageTemperature) enter the computation, so the
    shuffles are narrower and more rows collapse as copies.  Rows equal in those
    four columns are tied in the reading order whatever their other columns, so
    the multiset of output rows over these columns equals that of ``gold_city``.
    With ``expand=False`` identical readings stay one row, their number in ``copies``.
    """
    return rolling_indicators(silver_city.select("country", "city", "date", "AverageTemperature"), CITY.keys, expand=expand, tasks=tasks)


def gold_global(silver_global: DataFrame) -> DataFrame:
    """Yearly indicators of the global land series, taken as one place.

    The statistics run over one row per year, a number fixed by the calendar.
    """
    return yearly_indicators(silver_global, GLOBAL.keys, GLOBAL.reading)


GOLD_BUILDERS = {"country": gold_country, "state": gold_state, "city": gold_city}


def silver_from_source(spark: SparkSession, source_dir: str, grain: Grain, fmt: str = "parquet") -> DataFrame:
    return silver(raw(spark, source_dir, grain, fmt), grain)


def gold_from_source(spark: SparkSession, source_dir: str, grain: Grain, fmt: str = "parquet") -> DataFrame:
    if grain is CITY:
        table = raw(spark, source_dir, grain, fmt)
        return gold_city(silver(table, grain), tasks_for(table))
    builder = gold_global if grain is GLOBAL else GOLD_BUILDERS[grain.name]
    return builder(silver_from_source(spark, source_dir, grain, fmt))


__all__ = ["raw", "silver", "gold_country", "gold_state", "gold_city", "gold_city_levels", "gold_global",
           "silver_from_source", "gold_from_source", "GRAINS"]
