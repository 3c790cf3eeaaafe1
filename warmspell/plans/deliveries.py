"""Loading the raw readings from CSV files, as they are delivered.

Bronze keeps every field as the text it is, so nothing a later rule might need is lost.  Silver
has dates and numbers.  Text where a number should be is listed in a table of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from warmspell.functions.dates import parse_date_text
from warmspell.functions.numbers import is_unreadable, parse_number
from warmspell.operators import cleaning
from warmspell.operators.grains import GRAINS, Grain
from warmspell.sources.readers import input_path, read_csv_text
from warmspell.sources.schemas import INPUT_SCHEMAS
from warmspell.sources.store import TableStore

UNREADABLE_TABLE = "unreadable_numbers"
# Quoted fields may hold line breaks, and a doubled quote stands for one.  Such a file is read by
# one task, so large deliveries should come as several files in a folder.
DELIVERY_OPTIONS = {"multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}


def read_delivery(spark: SparkSession, folder: str, grain: Grain) -> DataFrame:
    """One delivered file or folder of files, every field as text; an empty field, quoted or not, is NULL."""
    rows = read_csv_text(spark, input_path(folder, grain.source, "csv"), DELIVERY_OPTIONS)
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns])


def number_columns(grain: Grain) -> list[str]:
    return [f.name for f in INPUT_SCHEMAS[grain.source].fields if isinstance(f.dataType, DoubleType)]


def unreadable_numbers(bronze: DataFrame, grain: Grain) -> DataFrame:
    """``(source, column, text)`` for every field that holds text where a number should be."""
    columns = number_columns(grain)
    fields = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in columns])
    # Most records have none, and are passed over before any array is made.
    found = bronze.where(reduce(lambda a, b: a | b, [is_unreadable(F.col(c)) for c in columns])).select(F.explode(F.filter(fields, lambda f: is_unreadable(f["text"]))).alias("f"))
    return found.select(F.lit(grain.source).alias("source"), "f.column", "f.text")


def typed(bronze: DataFrame, grain: Grain) -> DataFrame:
    """The cleaned rows of one delivery; text that is no number becomes NULL."""
    return cleaning.clean(bronze.withColumns({c: parse_number(F.col(c)) for c in number_columns(grain)}), grain)


def readings(bronze: DataFrame, grain: Grain) -> DataFrame:
    """The kept records of one delivery in the columns all sources share, marking unreadable temperatures."""
    place = grain.raw_place
    kept = cleaning.require_not_null(bronze.withColumn("date", parse_date_text(F.col("dt"))), ("date",) + grain.required)
    return kept.select(F.lit(grain.source).alias("source"), (F.col("Country") if grain.raw_country else F.lit(None).cast("string")).alias("country"),
                       (F.col(place) if place else F.lit(None).cast("string")).alias("place"), "date",
                       parse_number(F.col(grain.reading)).alias("temperature"), is_unreadable(F.col(grain.reading)).alias("unreadable"))


def load_delivery(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Store the bronze and silver tables of all four delivered inputs and the table of unreadable
    numbers; return the kept records of all inputs.  The files are read once."""
    for g in GRAINS:
        store.overwrite(read_delivery(spark, folder, g), g.bronze_table)
        store.overwrite(typed(store.read(g.bronze_table), g), g.silver_table)
    bronze = [(store.read(g.bronze_table), g) for g in GRAINS]
    union = lambda each: reduce(DataFrame.unionByName, [each(rows, g) for rows, g in bronze])
    store.overwrite(union(unreadable_numbers), UNREADABLE_TABLE)
    return union(readings)
