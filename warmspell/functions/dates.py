"""Month parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

WHITE_SPACE = " \t\n\x0b\x0c\r\x85\xa0\u2007\u202f\u3000"

# Accepted month text, after trimming: a four-digit year, optionally a one- or
# two-digit month, optionally a one- or two-digit day, optionally followed by a
# time after 'T' or a space.  Whether the day exists in the calendar is then
# decided by the cast, which yields NULL for days such as 1899-02-30.
VALID_DATE_PATTERN = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ].*)?)?)?$"
# The usual form, which needs no trimming: trimming takes longer than all the rest.
PLAIN_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date_text(text: Column) -> Column:
    """The date a month text names, or NULL when the text is not a valid date."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return (F.when(text.rlike(PLAIN_DATE_PATTERN), text.try_cast(DateType()))
             .when(trimmed.rlike(VALID_DATE_PATTERN), trimmed.try_cast(DateType())))


def date_of(df: DataFrame, src: str) -> Column:
    """``src`` as a date, whatever type it arrived as."""
    kind = df.schema[src].dataType
    if isinstance(kind, DateType):
        return F.col(src)
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return F.to_date(F.col(src))
    return parse_date_text(F.col(src).cast(StringType()))


def normalize_date(df: DataFrame, src: str = "dt", dst: str = "date") -> DataFrame:
    """Append ``dst`` parsed from ``src`` and drop ``src``; invalid dates become NULL."""
    out = df.withColumn(dst, date_of(df, src))
    return out.drop(src) if src != dst else out


def calendar_parts(df: DataFrame, parts=("year",), date_col: str = "date") -> DataFrame:
    """Add ``year`` and/or ``month`` of ``date_col`` as integers."""
    makers = {"year": F.year, "month": F.month}
    return df.withColumns({p: makers[p](F.col(date_col)).cast("int") for p in parts})


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
