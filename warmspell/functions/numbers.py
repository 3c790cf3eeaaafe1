"""Numbers in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from warmspell.functions.dates import WHITE_SPACE

NUMBER_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"
# The usual form, which needs no trimming.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_number(text: Column) -> Column:
    """The number a text names, white space around it aside, or NULL.

    A plain cast would also take Java's own notation, such as ``5d`` or ``0x1p3``.
    """
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return (F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))
             .when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double")))


def is_unreadable(text: Column) -> Column:
    """Whether a field holds text that is not a number; an empty field doesn't."""
    return text.isNotNull() & parse_number(text).isNull()
