"""Where it is warm and where it gets warmer: grid cells and long-term trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmspell.operators.indicators import ANOMALY, COPIES, LEVEL, RISK

CELL_DEGREES = 5
_NUMBER = r"([0-9]+\.?[0-9]*|\.[0-9]+)"


def degrees(text: Column, positive: str, negative: str, most: int) -> Column:
    """A coordinate such as ``57.05N`` as signed degrees; NULL if it is not one."""
    size = F.regexp_extract(text, f"^{_NUMBER}[{positive}{negative}]$", 1).try_cast("double")
    return F.when(size <= most, F.when(text.endswith(negative), -size).otherwise(size))


def latitude(text: Column) -> Column:
    return degrees(text, "N", "S", 90)


def longitude(text: Column) -> Column:
    return degrees(text, "E", "W", 180)


def city_positions(silver_city: DataFrame) -> DataFrame:
    """Each city's most frequent pair of readable coordinates, as text; ties go to the first in order.

    Pairs are counted before they are read: a filter would move to the rows, and read every one.
    """
    pairs = silver_city.groupBy("country", "city", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    readable = latitude(F.col("latitude")).isNotNull() & longitude(F.col("longitude")).isNotNull()
    best = F.min(F.when(readable, F.struct(-F.col("n"), "latitude", "longitude"))).alias("_best")
    found = pairs.groupBy("country", "city").agg(best).where(F.col("_best").isNotNull())
    return found.select("country", "city", "_best.latitude", "_best.longitude")


def _cell(angle: Column, size: int) -> Column:
    return (F.floor(angle / size) * size).cast("int")


def stress_map(city_levels: DataFrame, positions: DataFrame, size: int = CELL_DEGREES) -> DataFrame:
    """City readings, high-risk readings and mean anomaly per grid cell and year.

    ``city_levels`` are gold city rows with their number of ``copies``.  They are summed per city
    and year before they meet the positions.  The pole and the 180th meridian belong to the last
    northern and the first western cell.  Cities without a position share NULL cells.
    """
    copies = F.col(COPIES)
    years = city_levels.groupBy("country", "city", "year").agg(
        F.sum(copies).alias("readings"), F.sum(F.when(F.col(RISK) == 1, copies).otherwise(0)).alias("risk_readings"),
        F.sum(F.col(ANOMALY) * copies).alias("_sum"), F.sum(F.when(F.col(ANOMALY).isNotNull(), copies)).alias("_n"))
    lat, lon = latitude(F.col("latitude")), longitude(F.col("longitude"))
    cells = positions.select("country", "city", F.least(_cell(lat, size), F.lit(90 - size)).alias("lat_cell"),
                             _cell(F.when(lon == 180, -180).otherwise(lon), size).alias("lon_cell"))
    return years.join(cells, ["country", "city"], "left").groupBy("lat_cell", "lon_cell", "year").agg(
        F.count(F.lit(1)).alias("cities"), F.sum("readings").alias("readings"), F.sum("risk_readings").alias("risk_readings"),
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_anomaly"))


def warming_rates(levels: DataFrame, keys, since: int = 1880, level: str = LEVEL) -> DataFrame:
    """Per place: its yearly levels from ``since`` on and their least-squares slope in degrees per decade.

    The slope is Spark's own mergeable aggregate around running means, so long series and large
    values lose no precision.  NULL and NaN levels are ignored; one level alone has no slope.
    """
    used = levels.where((F.col("year") >= since) & F.col(level).isNotNull() & ~F.isnan(level))
    return used.groupBy(*keys).agg(F.count(F.lit(1)).alias("years"), (F.regr_slope(level, "year") * 10).alias("degrees_per_decade"))
