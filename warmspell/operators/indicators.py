"""Per-place warmth indicators.

For every place (a country, a ``(country, state)`` pair, a ``(country, city)``
pair, or the whole globe) the gold tables hold

    level     = yearly mean of the readings, or a trailing 12-reading mean
    baseline  = mean of the place's non-NULL levels over all time (a mean of means)
    anomaly   = level - baseline
    spread    = sample standard deviation of the place's anomalies
    high risk = 1 when anomaly > spread, strictly, else 0

Plans are shaped for skew: yearly levels come from a partially aggregated
``groupBy``, so a place's many readings collapse on the map side; the per-place
statistics then run over one row per place-year, whose count is bounded by the
calendar.  Rolling city levels collapse identical rows next to each other in the
sorted readings, so a row repeated millions of times costs a few rows in the place's
window, and no table of all distinct rows is held or shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warmspell.functions.dates import calendar_parts
from warmspell.functions.labels import anomaly, risk_label

LEVEL = "avg_yearly_temperature"
ROLLING_LEVEL = "rolling_12_month_avg_temp"
BASELINE = "historical_avg_temperature"
ANOMALY = "temperature_anomaly"
SPREAD = "anomaly_stddev"
RISK = "high_climate_risk"
STAT_COLUMNS = (BASELINE, ANOMALY, SPREAD, RISK)

# Number of identical rows that one row stands for.
COPIES = "copies"
# Copies written out at a time; keeps the generated arrays small.
COPY_CHUNK = 1 << 14
# Readings that one task sorts; about 100 MB.
TASK_ROWS = 500_000


def yearly_mean(silver: DataFrame, keys, value: str = "AverageTemperature", date_col: str = "date") -> DataFrame:
    """``avg_yearly_temperature`` per place and calendar year.

    NULL readings are skipped; a year whose readings are all NULL keeps a row
    with a NULL level.  Repeated rows each count.
    """
    return (silver.groupBy(*keys, F.year(date_col).cast("int").alias("year"))
                  .agg(F.avg(value).alias(LEVEL)))


def historical_baseline(levels: DataFrame, keys, level: str = LEVEL) -> DataFrame:
    """One row per place with the mean of its non-NULL levels over all time."""
    return levels.groupBy(*keys).agg(F.avg(level).alias(BASELINE))


def anomaly_spread(anomalies: DataFrame, keys) -> DataFrame:
    """One row per place with the sample standard deviation of its anomalies."""
    return anomalies.groupBy(*keys).agg(F.stddev_samp(ANOMALY).alias(SPREAD))


def attach_baseline(df: DataFrame, baselines: DataFrame, keys) -> DataFrame:
    """Add the place's baseline to each row (inner equi-join on the place key)."""
    return df.join(baselines, list(keys), "inner")


def attach_spread(df: DataFrame, spreads: DataFrame, keys) -> DataFrame:
    """Add the place's anomaly spread to each row (inner equi-join on the place key)."""
    return df.join(spreads, list(keys), "inner")


def attach_statistics(levels: DataFrame, keys, level: str = LEVEL, method: str = "window") -> DataFrame:
    """Add baseline, anomaly, spread and label to rows that carry a level.

    ``window`` (default) computes both per-place statistics with one window
    partitioned by the place: one shuffle, no join.  ``aggregate`` computes
    them with partially aggregated ``groupBy``s joined back, which suits places
    with very long series.  Both give the same numbers.
    """
    keys = list(keys)
    lvl = F.col(level)
    if method == "window" or not keys:
        place = Window.partitionBy(*keys)
        out = levels.withColumn(BASELINE, F.avg(lvl).over(place))
        out = out.withColumn(ANOMALY, anomaly(lvl, F.col(BASELINE)))
        out = out.withColumn(SPREAD, F.stddev_samp(ANOMALY).over(place))
    elif method == "aggregate":
        out = attach_baseline(levels, historical_baseline(levels, keys, level), keys)
        out = out.withColumn(ANOMALY, anomaly(lvl, F.col(BASELINE)))
        out = attach_spread(out, anomaly_spread(out, keys), keys)
    else:
        raise ValueError(f"unknown method {method!r}")
    out = out.withColumn(RISK, risk_label(F.col(ANOMALY), F.col(SPREAD)))
    first = keys + [c for c in levels.columns if c not in keys]
    return out.select(*first, *STAT_COLUMNS)


def yearly_indicators(silver: DataFrame, keys, value: str = "AverageTemperature", method: str = "window") -> DataFrame:
    """Yearly gold indicators: one row per place and year present in ``silver``."""
    return attach_statistics(yearly_mean(silver, keys, value), keys, LEVEL, method)


def rolling_mean(df: DataFrame, keys, order, value: str, rows: int = 12, out: str = ROLLING_LEVEL) -> DataFrame:
    """Mean of the non-NULL ``value`` over this row and the ``rows - 1`` rows
    before it, per place, in ``order``; NULL when the frame has no reading.

    Every row of a place goes through one window task; ``rolling_indicators``
    collapses identical rows first.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - rows, 0)
    return df.withColumn(out, F.avg(value).over(w))


def deal(rows: DataFrame, keys, tasks: int | None = None) -> DataFrame:
    """``rows`` shuffled so that one task has all rows of a place."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def tasks_for(table: DataFrame, multiple: int = 1) -> int | None:
    """Into how many tasks to deal the places of ``table``, so that none sorts much more than
    ``TASK_ROWS`` rows however long the table gets; None if it is short.

    Spark sizes tasks by compressed bytes, of which readings need few, so it would give a task more
    rows than its memory holds.  Counting a stored table reads no column.
    """
    tasks = -(-table.count() // TASK_ROWS)
    return -(-tasks // multiple) * multiple if tasks > table.sparkSession.sparkContext.defaultParallelism else None


def rolling_indicators(silver: DataFrame, keys, value: str = "AverageTemperature", date_col: str = "date",
                       rows: int = 12, level: str = ROLLING_LEVEL, expand: bool = True,
                       copy_chunk: int = COPY_CHUNK, tasks: int | None = None, dealt: bool = False) -> DataFrame:
    """Per-row gold indicators on a trailing ``rows``-reading mean.

    Each place's rows are ordered by date, then by ``value`` ascending with NULLs
    first, then by the remaining columns (so the order is total and repeatable).
    One output row per input row, repeats included.

    Of identical rows, at most ``rows`` enter the place's window: from the ``rows``-th copy on
    the frame holds only copies, so that one stands for all later ones, with
    their number as its weight in the baseline and spread.  Copies are written
    out again at the end; with ``expand=False`` rows keep their number in the
    column ``copies`` instead, which summaries can add up.

    Places are dealt to ``tasks`` tasks (see ``tasks_for``), or to as many as Spark chooses.
    With ``dealt``, each place's rows are in one task already and are not shuffled again.
    """
    if rows < 2:
        raise ValueError("a rolling mean needs a frame of at least 2 rows")
    keys = list(keys)
    cols = silver.columns
    place = Window.partitionBy(*keys)
    order = [date_col, value, *[c for c in cols if c not in set(keys) | {date_col, value}]]

    # A shuffle by place and one sort serve all windows: each asks for the same order.
    first = [F.col(c).asc_nulls_first() for c in order]
    copy = lambda w: F.row_number().over(w) - F.rank().over(w) + 1
    month = Window.partitionBy(*keys, date_col).orderBy(*first[1:])
    kept = (silver if dealt else deal(silver, keys, tasks)).withColumns({
        "_n": F.count(F.lit(1)).over(month.rangeBetween(Window.currentRow, Window.currentRow)), "_copy": copy(month)})
    kept = kept.where(F.col("_copy") <= rows).drop("_copy")
    out = rolling_mean(kept, keys, first, value, rows, level).withColumn("_copy", copy(place.orderBy(*first)))
    out = out.withColumn(COPIES, F.when(F.col("_copy") == rows, F.col("_n") - (rows - 1)).otherwise(F.lit(1).cast("long"))).drop("_n", "_copy")

    copies = F.col(COPIES)
    n = F.sum(F.when(F.col(level).isNotNull(), copies)).over(place)
    out = out.withColumns({"_levels": n, BASELINE: F.try_divide(F.sum(F.col(level) * copies).over(place), n)})
    out = out.withColumn(ANOMALY, anomaly(F.col(level), F.col(BASELINE)))
    total = F.sum(F.col(ANOMALY) * copies).over(place)
    squares = F.sum(F.col(ANOMALY) * F.col(ANOMALY) * copies).over(place)
    variance = (squares - total * total / F.col("_levels")) / (F.col("_levels") - 1)
    out = out.withColumn(SPREAD, F.when(F.col("_levels") >= 2, F.sqrt(F.greatest(variance, F.lit(0.0)))))
    out = out.withColumn(RISK, risk_label(F.col(ANOMALY), F.col(SPREAD)))
    if expand:
        # In two steps, so that no array grows with the number of copies alone.
        out = out.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1, F.lit(copy_chunk).cast("long"))))
        out = out.withColumn("_copy", F.explode(F.sequence(
            F.lit(1), F.least(F.lit(copy_chunk), copies - F.col("_from")).cast("int"))))
    out = calendar_parts(out, ("year", "month"), date_col)
    tail = [c for c in cols if c not in set(keys) | {date_col}]
    return out.select(*keys, date_col, "year", "month", *tail, level, *STAT_COLUMNS, *([] if expand else [COPIES]))
