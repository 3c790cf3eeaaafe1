"""One spelling for place names that differ only in case or surrounding white space.

Cleaning keeps names as they come, so ``'Norvale'``, ``' Norvale'`` and ``'NORVALE'`` are three
places with a broken series each.  The most used spelling wins.  Votes are counted over the
distinct spellings, a table that grows with the number of places, not of readings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmspell.operators.grains import Grain

EDGE_SPACE = " \t\n\r"


def alike(name: Column) -> Column:
    """What alike names have in common: accents, inner spaces and Unicode form still matter."""
    return F.lower(F.btrim(name, F.lit(EDGE_SPACE)))


def count_spellings(silver: list[tuple[Grain, DataFrame]]) -> DataFrame:
    """``(source, country, place, rows)`` for each distinct spelling in some cleaned inputs."""
    counted = []
    for grain, rows in silver:
        place = F.col(grain.place) if grain.place else F.lit(None).cast("string")
        counted.append(rows.groupBy("country", place.alias("place")).agg(F.count(F.lit(1)).alias("rows"))
                           .select(F.lit(grain.source).alias("source"), "country", "place", "rows"))
    return reduce(DataFrame.unionByName, counted)


def _winner(counts: DataFrame, groups: list[str], name: str, out: str) -> DataFrame:
    """The name with the most rows in each group; of equals the first in code-point order."""
    votes = counts.groupBy(*groups, name).agg(F.sum("rows").alias("rows"))
    return votes.groupBy(*groups).agg(F.min(F.struct(-F.col("rows"), F.col(name).alias("name"))).alias("_best")).select(
        *groups, F.col("_best.name").alias(out))


def choose_spellings(counts: DataFrame) -> DataFrame:
    """Add ``repaired_country`` and ``repaired_place`` to counted spellings.

    Alike countries get one spelling for all sources, alike places one within their source and
    among alike countries.  ``place`` stays NULL where the source has none.
    """
    keyed = counts.withColumns({"_country": alike(F.col("country")), "_place": alike(F.col("place"))})
    countries = _winner(keyed, ["_country"], "country", "repaired_country")
    places = _winner(keyed.where(F.col("place").isNotNull()), ["source", "_country", "_place"], "place", "repaired_place")
    return (keyed.join(countries, "_country").join(places, ["source", "_country", "_place"], "left")
                 .select("source", "country", "place", "repaired_country", "repaired_place", "rows"))


def respell(silver: DataFrame, spellings: DataFrame, grain: Grain) -> DataFrame:
    """The cleaned rows of one input with the chosen spellings; all rows and other columns stay."""
    own = spellings.where(F.col("source") == grain.source)
    own = own.select("country", *([F.col("place").alias(grain.place)] if grain.place else []), "repaired_country", "repaired_place")
    joined = silver.join(own, list(grain.keys))
    repaired = {"country": F.col("repaired_country")} | ({grain.place: F.col("repaired_place")} if grain.place else {})
    return joined.select(*[repaired[c].alias(c) if c in repaired else F.col(c) for c in silver.columns])
