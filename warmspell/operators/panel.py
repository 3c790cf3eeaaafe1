"""A gapless monthly series per city, each month once, and what was known before each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warmspell.operators.indicators import deal


def monthly_panel(silver: DataFrame, keys, value: str = "AverageTemperature", tasks: int | None = None) -> DataFrame:
    """``(*keys, month, readings, temperature)`` from each place's first month to its last.

    ``readings`` counts the month's values that are neither NULL nor NaN and ``temperature`` is
    their mean.  A month without any is filled with the mean of the place's other years in that
    calendar month, each year counting once; NULL if there are none.

    Readings are first aggregated by month, so repeats and busy places collapse before the shuffle.
    Missing months are then written out by the month before the gap: no calendar is joined.  Both
    windows need a place's months together, which are as many as the calendar has.

    Of a long table, places are dealt to ``tasks`` tasks first (see ``indicators.tasks_for``), so that
    no task sorts more months as the table grows; this one shuffle serves every later step by place.
    """
    keys = list(keys)
    if tasks:
        silver = deal(silver.select(*keys, "date", value), keys, tasks)
    read = F.when(~F.isnan(value), F.col(value))
    months = silver.groupBy(*keys, F.trunc("date", "month").alias("month")).agg(F.count(read).alias("readings"), F.avg(read).alias("temperature"))
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    months = months.withColumn("_until", until)
    every = months.withColumn("_month", F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))))
    missing = F.col("_month") != F.col("month")
    every = every.select(*keys, F.col("_month").alias("month"), F.when(missing, 0).otherwise(F.col("readings")).cast("long").alias("readings"),
                         F.when(~missing, F.col("temperature")).alias("temperature"))
    usual = F.avg("temperature").over(Window.partitionBy(*keys, F.month("month")))
    return every.withColumn("temperature", F.coalesce("temperature", usual))


# What a forecast of a month may rest on; none of it is ever NULL.
PAST_COLUMNS = ("last_year", "usual", "last_departure", "year_departure")


def months_with_past(panel: DataFrame, keys) -> DataFrame:
    """Each month of ``monthly_panel`` from a place's second on, and the month after its last, with
    its ``temperature`` (NULL without a reading) and what earlier months tell about it.

    ``last_year`` is the reading twelve months before; months without one are left out.  ``usual``
    is the mean of all earlier readings of that calendar month.  ``last_departure`` is how far the
    month before was from its own ``usual``, and ``year_departure`` the mean of the last twelve such
    departures; 0 if unknown.
    """
    keys = list(keys)
    place = Window.partitionBy(*keys).orderBy("month")
    read = panel.select(*keys, "month", F.when(F.col("readings") > 0, F.col("temperature")).alias("_read"))
    # The panel has no gaps, so rows are months; each row speaks of the month that follows it.
    cases = read.select(*keys, F.add_months("month", 1).alias("month"), F.lead("_read").over(place).alias("temperature"),
                        F.lag("_read", 11).over(place).alias("last_year"))
    season = Window.partitionBy(*keys, F.month("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cases = cases.withColumn("usual", F.avg("last_year").over(season))
    departure = F.col("temperature") - F.col("usual")
    zero = F.lit(0.0)
    cases = cases.withColumn("_departure", departure).withColumns({
        "last_departure": F.coalesce(F.lag("_departure").over(place), zero),
        "year_departure": F.coalesce(F.avg("_departure").over(place.rowsBetween(-12, -1)), zero)})
    return cases.where(F.col("last_year").isNotNull()).select(*keys, "month", "temperature", *PAST_COLUMNS)
