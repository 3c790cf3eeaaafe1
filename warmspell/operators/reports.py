"""Summaries of the gold tables: class balance, trends, rollups, top-k and
dashboard cells.  All are aggregations or per-place windows whose size is
bounded by the calendar, except where noted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warmspell.operators.indicators import ANOMALY, COPIES, LEVEL, RISK
from warmspell.operators.ranking import descending_rank, valid_number


def risk_distribution(gold: DataFrame) -> DataFrame:
    """``(high_climate_risk, count)`` for each label value that occurs.

    A row stands for as many as its ``copies`` say, if there is that column.
    """
    return gold.groupBy(RISK).agg(F.sum(_copies(gold)).alias("count"))


def _copies(gold: DataFrame) -> Column:
    return F.col(COPIES) if COPIES in gold.columns else F.lit(1)


def yearly_risk_share(gold_country: DataFrame) -> DataFrame:
    """Per year: reporting countries, how many are labelled high risk, and the share."""
    return (gold_country.groupBy("year")
                        .agg(F.count(F.lit(1)).alias("countries"), F.count_if(F.col(RISK) == 1).alias("at_risk"))
                        .withColumn("risk_share", F.col("at_risk") / F.col("countries")))


def top_warm_years(gold_country: DataFrame, n: int = 3, keys=("country",)) -> DataFrame:
    """Each place's ``n`` warmest years by anomaly; equal anomalies by later year first."""
    w = Window.partitionBy(*keys).orderBy(F.col(ANOMALY).desc(), F.col("year").desc())
    return (gold_country.filter(valid_number(ANOMALY))
                        .withColumn("rank", F.row_number().over(w))
                        .filter(F.col("rank") <= n)
                        .select(*keys, F.col("rank").cast("int").alias("rank"), "year", ANOMALY, RISK))


def risk_years_by_country(gold_country: DataFrame) -> DataFrame:
    """Per country: years, high-risk years, their share, first and last high-risk year."""
    risky = F.col(RISK) == 1
    return (gold_country.groupBy("country")
                        .agg(F.count(F.lit(1)).alias("years"),
                             F.count_if(risky).alias("risk_years"),
                             F.min(F.when(risky, F.col("year"))).alias("first_risk_year"),
                             F.max(F.when(risky, F.col("year"))).alias("last_risk_year"))
                        .select("country", "years", "risk_years", (F.col("risk_years") / F.col("years")).alias("risk_share"),
                                "first_risk_year", "last_risk_year"))


def risk_streaks(gold_country: DataFrame) -> DataFrame:
    """Per country: its longest run of consecutive high-risk years, where that run
    starts (the earliest on ties) and how many runs there are.

    Gaps and islands: among labelled years, ``year - row_number`` is constant
    within a run of consecutive years.
    """
    w = Window.partitionBy("country").orderBy("year")
    labelled = (gold_country.filter(F.col(RISK) == 1)
                            .withColumn("_island", F.col("year") - F.row_number().over(w))
                            .groupBy("country", "_island")
                            .agg(F.count(F.lit(1)).cast("int").alias("_len"), F.min("year").alias("_start")))
    per_country = (labelled.groupBy("country")
                           .agg(F.max(F.struct(F.col("_len"), (-F.col("_start")).alias("_neg_start"))).alias("_best"),
                                F.count(F.lit(1)).alias("streaks")))
    countries = gold_country.select("country").distinct()
    return (countries.join(per_country, "country", "left")
                     .select("country",
                             F.coalesce(F.col("_best._len"), F.lit(0)).cast("int").alias("longest_streak"),
                             (-F.col("_best._neg_start")).cast("int").alias("streak_start"),
                             F.coalesce(F.col("streaks"), F.lit(0)).cast("long").alias("streaks")))


def warm_spells(gold_city: DataFrame) -> DataFrame:
    """Per city: its longest run of consecutive calendar months with a high-risk
    reading, where that run starts (the earliest on ties) and how many runs there are.

    Every step after the first groups rows of one city, so cities are shuffled once.
    """
    place = ["country", "city"]
    months = (gold_city.groupBy(*place, (F.col("year") * 12 + F.col("month") - 1).alias("_month"))
                       .agg(F.max(F.coalesce(RISK, F.lit(0))).alias("_warm")))
    # Within a run, months and the warm months so far grow alike.
    run = F.col("_month") - F.sum("_warm").over(Window.partitionBy(*place).orderBy("_month"))
    runs = (months.withColumn("_run", F.when(F.col("_warm") == 1, run)).groupBy(*place, "_run")
                  .agg(F.count(F.lit(1)).cast("int").alias("_len"), F.min("_month").alias("_start")))
    warm = F.col("_run").isNotNull()
    best = (runs.groupBy(*place)
                .agg(F.max(F.when(warm, F.struct("_len", (-F.col("_start")).alias("_back")))).alias("_best"), F.count("_run").alias("spells")))
    start = -F.col("_best._back")
    return best.select(*place, F.coalesce("_best._len", F.lit(0)).alias("longest_spell"),
                       F.make_date(F.floor(start / 12).cast("int"), start.cast("int") % 12 + 1, F.lit(1)).alias("spell_start"), "spells")


def latest_status(gold_country: DataFrame, buckets: int = 64) -> DataFrame:
    """Each country's most recent year, with a rank of those rows by anomaly,
    descending over all countries (``rank()`` semantics; NULL/NaN -> NULL).

    The rank is computed range by range (``operators.ranking``), not in one task.
    """
    cols = ["year", LEVEL, ANOMALY, RISK]
    latest = (gold_country.groupBy("country")
                          .agg(F.max_by(F.struct(*cols), "year").alias("_row"))
                          .select("country", *[F.col(f"_row.{c}").alias(c) for c in cols]))
    return descending_rank(latest, ANOMALY, "warm_rank", buckets).select("country", *cols, "warm_rank")


def state_country_gap(gold_country: DataFrame, gold_state: DataFrame) -> DataFrame:
    """Country level against the mean of its states' levels, per country-year in both."""
    states = (gold_state.groupBy("country", "year")
                        .agg(F.count(F.lit(1)).alias("states"), F.avg(LEVEL).alias("state_mean")))
    return (states.join(gold_country.select("country", "year", F.col(LEVEL).alias("country_level")),
                        ["country", "year"], "inner")
                  .select("country", "year", "states", "state_mean", "country_level",
                          (F.col("state_mean") - F.col("country_level")).alias("gap")))


def place_risk_rollup(gold_state: DataFrame) -> DataFrame:
    """Per country-year: state rows, those labelled high risk, and the share."""
    return (gold_state.groupBy("country", "year")
                      .agg(F.count(F.lit(1)).alias("states"), F.count_if(F.col(RISK) == 1).alias("at_risk"))
                      .withColumn("risk_share", F.col("at_risk") / F.col("states")))


def city_risk_rollup(gold_city: DataFrame) -> DataFrame:
    """Per country-year: city readings, high-risk readings, distinct cities and
    distinct cities with a high-risk reading.

    Two partial aggregations (per city-year, then per country-year) instead of
    two distinct aggregates, so no row is duplicated and a large country is
    combined on the map side.  A row stands for as many readings as its
    ``copies`` say, if there is that column.
    """
    copies = _copies(gold_city)
    per_city = (gold_city.groupBy("country", "year", "city")
                         .agg(F.sum(copies).alias("_readings"), F.sum(F.when(F.col(RISK) == 1, copies).otherwise(0)).alias("_risky")))
    return (per_city.groupBy("country", "year")
                    .agg(F.sum("_readings").alias("readings"), F.sum("_risky").alias("risk_readings"),
                         F.count(F.lit(1)).alias("cities"), F.count_if(F.col("_risky") > 0).alias("risk_cities")))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def anomaly_quantiles(golds: dict, probs=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate anomaly quantiles per grain (``{grain: gold DataFrame}``).

    ``percentile_approx`` keeps a mergeable sketch per partition, so the work is
    spread and the rank error is at most n / accuracy.
    """
    parts = [g.select(F.lit(name).alias("grain"), F.col(ANOMALY).alias("_a")).filter(valid_number("_a"))
             for name, g in golds.items()]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return (values.groupBy("grain")
                  .agg(F.percentile_approx("_a", qs, accuracy).alias("_v"))
                  .select("grain", F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")).alias("_z"))
                  .select("grain", F.inline("_z")))


def approx_cities_per_country(silver_city: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cities per country (HyperLogLog++) and exact kept rows."""
    return (silver_city.groupBy("country")
                       .agg(F.approx_count_distinct("city", rsd).cast("long").alias("cities"),
                            F.count(F.lit(1)).alias("rows")))


def approx_yearly_median(silver: DataFrame, value: str = "AverageTemperature", accuracy: int = 10_000) -> DataFrame:
    """Per year: readings and their approximate median (rank error <= n / accuracy)."""
    return (silver.filter(valid_number(value))
                  .groupBy(F.year("date").cast("int").alias("year"))
                  .agg(F.count(F.lit(1)).alias("readings"), F.percentile_approx(value, 0.5, accuracy).alias("median")))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """A uniform Bernoulli sample of about ``fraction`` of the rows, drawn per partition."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def latest_rows(df: DataFrame, order: str, keys, n: int, cols=None, tie_cols=()) -> DataFrame:
    """The ``n`` rows with the greatest ``order``, ties by ``keys`` (then
    ``tie_cols`` with NULLs first) ascending: a top-k that never sorts the table."""
    ordering = [F.col(order).desc()] + [F.col(k).asc() for k in keys] + [F.col(c).asc_nulls_first() for c in tie_cols]
    out = df.orderBy(*ordering).limit(n)
    return out.select(*cols) if cols else out


def preview_rows(df: DataFrame, cols=None, n: int = 5, order=None) -> DataFrame:
    """A few rows to check that a table exists and reads back; pass ``order`` for a repeatable pick."""
    out = df.select(*cols) if cols else df
    if order:
        out = out.orderBy(*order)
    return out.limit(n)


def temperature_trend(gold_country: DataFrame, since: int = 1880) -> DataFrame:
    """Mean yearly temperature across countries for each year from ``since``."""
    return (gold_country.filter(F.col("year") >= since)
                        .groupBy("year")
                        .agg(F.avg(LEVEL).alias("avg_temperature"), F.count(F.lit(1)).alias("countries")))


def anomaly_trend(gold_country: DataFrame) -> DataFrame:
    """Mean anomaly across countries for each year."""
    return gold_country.groupBy("year").agg(F.avg(ANOMALY).alias("avg_anomaly"), F.count(F.lit(1)).alias("countries"))


def stress_heatmap(gold_country: DataFrame, since: int = 1880) -> DataFrame:
    """Country-by-year heatmap cells (label and anomaly) from ``since``; absent
    country-years have no cell."""
    return gold_country.filter(F.col("year") >= since).select("country", "year", RISK, ANOMALY)


def stress_grid(gold_country: DataFrame, years) -> DataFrame:
    """The heatmap as a grid: one row per country, one column per year in ``years``."""
    return gold_country.groupBy("country").pivot("year", list(years)).agg(F.max(RISK))


def anomaly_by_risk(gold_country: DataFrame) -> DataFrame:
    """Anomalies in normal against high-risk periods: count, mean, min, max."""
    return (gold_country.groupBy(RISK)
                        .agg(F.count(F.lit(1)).alias("periods"), F.avg(ANOMALY).alias("avg_anomaly"),
                             F.min(ANOMALY).alias("min_anomaly"), F.max(ANOMALY).alias("max_anomaly")))



def global_country_gap(gold_global: DataFrame, gold_country: DataFrame) -> DataFrame:
    """Per year in both tables: countries reporting, the mean of their levels, the
    global land level and the gap between them, to spot inconsistent inputs.

    The country side is aggregated to one row per year first, so the join is
    between two tables bounded by the calendar.
    """
    countries = (gold_country.groupBy("year")
                             .agg(F.count(F.lit(1)).alias("countries"), F.avg(LEVEL).alias("country_mean")))
    return (countries.join(gold_global.select("year", F.col(LEVEL).alias("global_level")), "year", "inner")
                     .select("year", "countries", "country_mean", "global_level",
                             (F.col("country_mean") - F.col("global_level")).alias("gap")))


def decade_risk_summary(gold: DataFrame, keys=("country",)) -> DataFrame:
    """Per place and decade: years reported, high-risk years, their share, and
    the mean and largest anomaly (NULL and NaN anomalies skipped)."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")
    valid = F.when(valid_number(ANOMALY), F.col(ANOMALY))
    return (gold.groupBy(*keys, decade)
                .agg(F.count(F.lit(1)).alias("years"), F.count_if(F.col(RISK) == 1).alias("risk_years"),
                     F.avg(valid).alias("avg_anomaly"), F.max(valid).alias("max_anomaly"))
                .select(*keys, "decade", "years", "risk_years", (F.col("risk_years") / F.col("years")).alias("risk_share"),
                        "avg_anomaly", "max_anomaly"))
