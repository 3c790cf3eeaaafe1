"""Readers for the raw reading files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warmspell.sources.schemas import INPUT_SCHEMAS


def convert(df: DataFrame, schema: StructType) -> DataFrame:
    """Give the declared columns their declared types and keep every other column.

    A value that cannot take the type becomes NULL rather than failing the job.
    """
    casts = {f.name: F.col(f.name).try_cast(f.dataType)
             for f in schema.fields
             if f.name in df.columns and df.schema[f.name].dataType != f.dataType}
    return df.withColumns(casts) if casts else df


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``convert``, with declared columns that the input lacks added as NULL at the end."""
    df = convert(df, schema)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def _csv_reader(spark: SparkSession, options: dict | None):
    # Names are kept exactly: surrounding white space is part of the value.
    return (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
                 .option("ignoreTrailingWhiteSpace", False).options(**(options or {})))


def read_csv_text(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """A CSV file or folder with a header row, every value as the text it is."""
    return _csv_reader(spark, options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             options: dict | None = None) -> DataFrame:
    """A CSV file or folder with a header row.

    With ``schema`` the file is read as text and the declared columns are cast,
    so no inference pass runs and unknown columns pass through as text; without
    it Spark infers every column's type, as an exploratory load would.
    ``options`` go to Spark's CSV reader (for example ``nullValue`` when the
    files mark NULL apart from the empty string).
    """
    if schema is None:
        return _csv_reader(spark, options).option("inferSchema", True).csv(path)
    return conform(read_csv_text(spark, path, options), schema)


def input_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_input(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """One raw input (``global_readings``, ``country_readings``, ...) with its declared types."""
    schema = INPUT_SCHEMAS[name]
    path = input_path(source_dir, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema, options)
    return conform(spark.read.format(fmt).load(path), schema)
