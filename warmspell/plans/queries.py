"""Every named query as a function of ``(spark, source_dir)``.

``source_dir`` holds the raw inputs as ``<name>.parquet``.  Queries whose job
is to store a table write it to a fresh folder below the cluster's shared
folder (``spark.checkpoint.dir``) and return the stored table read back; the
others return a lazy DataFrame.  All of them read the whole inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmspell.operators import alerts, cleaning, confidence, hindsight, names, quality, regions, reports
from warmspell.operators import model as m
from warmspell.operators.grains import CITY, COUNTRY, GLOBAL, GRAINS, STATE
from warmspell.operators.indicators import ANOMALY, ROLLING_LEVEL, SPREAD, tasks_for, yearly_mean
from warmspell.operators.panel import monthly_panel, months_with_past
from warmspell.plans import forecasts, layers, models, refresh
from warmspell.session import fresh_dir
from warmspell.sources.catalog import publish
from warmspell.sources.readers import read_input
from warmspell.sources.schemas import CITY_READINGS
from warmspell.sources.store import TableStore
from warmspell.streaming import jobs

QUARANTINE_TABLE = "rejected_readings"
SPELLINGS_TABLE = "place_spellings"


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_dir(spark, label))


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _silver(spark, source_dir, grain):
    return layers.silver_from_source(spark, source_dir, grain)


def _gold(spark, source_dir, grain):
    return layers.gold_from_source(spark, source_dir, grain)


def _city_levels(spark, source_dir, expand=True):
    """City indicators without uncertainty and coordinates, for summaries."""
    table = layers.raw(spark, source_dir, CITY)
    return layers.gold_city_levels(layers.silver(table, CITY), expand, tasks_for(table))


def _city_panel(spark, source_dir):
    table = layers.raw(spark, source_dir, CITY)
    return monthly_panel(layers.silver(table, CITY), CITY.keys, tasks=tasks_for(table))


def _written(spark, label, df):
    """``df`` stored once in the shared folder, for jobs that read it several times."""
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _stored(spark: SparkSession, label: str, df: DataFrame, table: str) -> DataFrame:
    store = _store(spark, label)
    store.overwrite(df, table)
    return store.read(table)


# Bronze and silver -----------------------------------------------------------------

def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the four raw inputs unchanged as bronze tables; ``(source, rows)`` per input."""
    store = _store(spark, "bronze_ingest")
    for g in GRAINS:
        store.overwrite(layers.raw(spark, source_dir, g), g.bronze_table)
    return _union([store.read(g.bronze_table).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(g.source).alias("source"), "rows") for g in GRAINS])


def silver_global_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global series with a valid month, stored as the silver global table."""
    return _stored(spark, "silver_global", _silver(spark, source_dir, GLOBAL), GLOBAL.silver_table)


def silver_country_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country readings with a valid month and a country, stored as silver."""
    return _stored(spark, "silver_country", _silver(spark, source_dir, COUNTRY), COUNTRY.silver_table)


def silver_state_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """State readings with a valid month, a state and a country, stored as silver."""
    return _stored(spark, "silver_state", _silver(spark, source_dir, STATE), STATE.silver_table)


def silver_city_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """City readings with a valid month, a city and a country, stored as silver."""
    return _stored(spark, "silver_city", _silver(spark, source_dir, CITY), CITY.silver_table)


def rejected_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row cleaning drops, with its reason, stored in a quarantine table."""
    rows = _union([cleaning.rejected(layers.raw(spark, source_dir, g), g) for g in GRAINS])
    return _stored(spark, "rejected_readings", rows, QUARANTINE_TABLE)


def cleaning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per input: rows read, kept, dropped per reason, and kept rows with no temperature."""
    return _union([cleaning.cleaning_counts(layers.raw(spark, source_dir, g), g) for g in GRAINS])


def duplicate_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place-months reported more than once after cleaning, and whether copies disagree."""
    return _union([quality.duplicate_readings(_silver(spark, source_dir, g), g) for g in (COUNTRY, STATE, CITY)])


def place_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each place's span, rows, readings and missing months."""
    return _union([quality.place_coverage(_silver(spark, source_dir, g), g) for g in (COUNTRY, STATE, CITY)])


def place_name_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of a place and the one chosen for it; the cleaned tables are stored with those."""
    store = _store(spark, "place_name_repair")
    silver = [(g, _silver(spark, source_dir, g)) for g in (COUNTRY, STATE, CITY)]
    store.overwrite(names.choose_spellings(names.count_spellings(silver)), SPELLINGS_TABLE)
    spellings = store.read(SPELLINGS_TABLE)
    for g, rows in silver:
        store.overwrite(names.respell(rows, spellings, g), g.silver_table)
    return spellings


def city_monthly_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's months without gaps, each once, missing ones filled from other years."""
    return _city_panel(spark, source_dir)


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """A few rows of the stored cleaned country table, read back."""
    stored = _stored(spark, "table_preview", _silver(spark, source_dir, COUNTRY), COUNTRY.silver_table)
    return reports.preview_rows(stored, n=5)


def sampled_city_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """About one percent of the cleaned city readings, drawn uniformly."""
    return reports.sample_rows(_silver(spark, source_dir, CITY), 0.01, seed=42)


# Gold -------------------------------------------------------------------------------

def gold_country_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly indicators per country, stored as the gold country table."""
    return _stored(spark, "gold_country", _gold(spark, source_dir, COUNTRY), COUNTRY.gold_table)


def gold_state_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly indicators per state within its country, stored as the gold state table."""
    return _stored(spark, "gold_state", _gold(spark, source_dir, STATE), STATE.gold_table)


def gold_city_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-reading city indicators on the trailing 12-reading mean, stored as gold."""
    return _stored(spark, "gold_city", _gold(spark, source_dir, CITY), CITY.gold_table)


def global_yearly_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly indicators of the global land series."""
    return _gold(spark, source_dir, GLOBAL)


def as_of_risk_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country-year's label as it stood at that year's end, beside today's."""
    return hindsight.as_of_labels(_gold(spark, source_dir, COUNTRY), COUNTRY.keys)


def risk_label_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How sure each country-year's risk label is, given the uncertainty of the readings."""
    return confidence.risk_confidence(_silver(spark, source_dir, COUNTRY), COUNTRY.keys)


def widening_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store country indicators without, then with, spread and label; read back."""
    store = _store(spark, "widening_overwrite")
    gold = _gold(spark, source_dir, COUNTRY)
    store.overwrite(gold.select("country", "year", "avg_yearly_temperature", "historical_avg_temperature", ANOMALY),
                    COUNTRY.gold_table)
    store.overwrite_widening(gold, COUNTRY.gold_table)
    return store.read(COUNTRY.gold_table)


# Full refresh and incremental refresh ---------------------------------------------

def climate_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all twelve tables in one run; ``(table, rows)`` per table."""
    return refresh.climate_refresh(spark, source_dir, _store(spark, "climate_refresh"))


# Streaming --------------------------------------------------------------------------

def _stream_dirs(spark, label):
    root = fresh_dir(spark, label)
    return root, f"{root}/_checkpoint"


def streaming_city_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the city reading files into the bronze city table, exactly once."""
    root, checkpoint = _stream_dirs(spark, "streaming_city_ingest")
    table = f"{root}/{CITY.bronze_table}"
    jobs.ingest_files(spark, source_dir, table, checkpoint, CITY_READINGS, glob="city_readings*.parquet")
    return spark.read.parquet(table)


def revision_dedup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the revision feed and keep each message once."""
    root, checkpoint = _stream_dirs(spark, "revision_dedup")
    table = f"{root}/city_revisions_distinct"
    jobs.dedup_revisions(spark, source_dir, table, checkpoint, glob="city_revisions*.parquet")
    return spark.read.parquet(table)


def city_revision_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the revision stream to the stored cleaned city table; the whole table."""
    root, checkpoint = _stream_dirs(spark, "city_revision_upsert")
    store = TableStore(spark, root)
    store.overwrite(_silver(spark, source_dir, CITY), CITY.silver_table)
    jobs.upsert_revisions(spark, source_dir, store, checkpoint, CITY.silver_table, glob="city_revisions*.parquet")
    return store.read(CITY.silver_table)


def revision_arrivals_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts of the revision feed: messages, invalid, new months, corrections, late."""
    root, checkpoint = _stream_dirs(spark, "revision_arrivals")
    marks = f"{root}/arrival_marks"
    jobs.arrivals_daily(spark, source_dir, marks, checkpoint, glob="city_revisions*.parquet")
    return jobs.arrivals_totals(spark, marks)


def latest_city_month_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's most recent published month, kept up to date from the revision stream."""
    root, checkpoint = _stream_dirs(spark, "latest_city_month")
    store = TableStore(spark, root)
    jobs.latest_city_months(spark, source_dir, store, checkpoint, glob="city_revisions*.parquet")
    return jobs.read_latest_months(store)


def warm_month_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for published city months that are unusually warm, kept up to date from the revision stream."""
    root, checkpoint = _stream_dirs(spark, "warm_month_alerts")
    store = TableStore(spark, root)
    store.overwrite(alerts.month_norms(_silver(spark, source_dir, CITY)), jobs.NORMS_TABLE)
    jobs.watch_warm_months(spark, source_dir, store, checkpoint, glob="city_revisions*.parquet")
    return jobs.read_alerts(store)


# Model ------------------------------------------------------------------------------

def country_feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete country-years with the four features packed in order."""
    return m.feature_vectors(_gold(spark, source_dir, COUNTRY), ["country"])


def country_keyed_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train/test assignment of each complete country-year by key hash."""
    vectors = country_feature_vectors(spark, source_dir)
    return m.keyed_split(vectors, ["country", "year"]).select("country", "year", "split")


def state_keyed_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train/test assignment of each complete state-year by key hash."""
    vectors = m.feature_vectors(_gold(spark, source_dir, STATE), ["country", "state"])
    return m.keyed_split(vectors, ["country", "state", "year"]).select("country", "state", "year", "split")


def country_risk_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit on the country training split; store and return test-split predictions."""
    predictions = models.country_predictions(_written(spark, "gold_country", _gold(spark, source_dir, COUNTRY)))[0]
    return _stored(spark, "country_predictions", predictions, models.COUNTRY_PREDICTIONS_TABLE)


def state_risk_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The classifier on state-years; stored test-split predictions."""
    predictions = models.state_predictions(_written(spark, "gold_state", _gold(spark, source_dir, STATE)))[0]
    return _stored(spark, "state_predictions", predictions, models.STATE_PREDICTIONS_TABLE)


def city_risk_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The classifier on city readings with the rolling level; stored test-split predictions."""
    levels = m.keyed_split(_city_levels(spark, source_dir).drop("AverageTemperature", "month"), [*CITY.keys, "year"])
    predictions = models.city_predictions(_written(spark, "gold_city", levels))[0]
    return _stored(spark, "city_predictions", predictions, models.CITY_PREDICTIONS_TABLE)


def country_model_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC of the country classifier on its test split."""
    return models.test_auc(country_risk_predictions(spark, source_dir))


def state_model_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC of the state classifier on its test split."""
    return models.test_auc(state_risk_predictions(spark, source_dir))


def city_model_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC of the city classifier on its test split."""
    return models.test_auc(city_risk_predictions(spark, source_dir))


def country_model_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts of the country classifier on its test split."""
    return m.confusion_matrix(country_risk_predictions(spark, source_dir))


def country_model_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted weights of the country classifier plus the intercept."""
    model = models.country_predictions(_written(spark, "gold_country", _gold(spark, source_dir, COUNTRY)))[1]
    return models.coefficients(spark, model)


def tracked_training_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, evaluate and record the country classifier; the appended run record."""
    store = _store(spark, "tracked_training_run")
    return models.tracked_training_run(spark, _gold(spark, source_dir, COUNTRY), store)


def score_with_latest_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record a training run, then score the country test split with the newest
    recorded model, without refitting, and store the predictions."""
    store = _store(spark, "score_with_latest_model")
    gold = _written(spark, "gold_country", _gold(spark, source_dir, COUNTRY))
    models.tracked_training_run(spark, gold, store)
    return models.score_with_latest_model(gold, store)


def next_year_risk_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's chance of being high risk next year, from what is known this year; stored."""
    as_of = _written(spark, "as_of_labels", as_of_risk_labels(spark, source_dir))
    return _stored(spark, "next_year_forecasts", forecasts.next_year_forecasts(as_of, COUNTRY.keys), forecasts.FORECASTS_TABLE)


# Reports ----------------------------------------------------------------------------

def city_month_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """One model over all cities that forecasts a city's next month: fit, saved, and its forecasts stored."""
    store = _store(spark, "city_month_forecast")
    cases = _written(spark, "months_with_past", months_with_past(_city_panel(spark, source_dir), CITY.keys))
    found, model = forecasts.next_month_forecasts(cases, CITY.keys)
    if model is not None:
        model.save(f"{store.root}/models/next_month")
    store.overwrite(found, forecasts.MONTH_FORECASTS_TABLE)
    return store.read(forecasts.MONTH_FORECASTS_TABLE)


def country_risk_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-years per risk label."""
    return reports.risk_distribution(_gold(spark, source_dir, COUNTRY))


def state_risk_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-years per risk label."""
    return reports.risk_distribution(_gold(spark, source_dir, STATE))


def city_risk_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """City readings per risk label."""
    return reports.risk_distribution(_city_levels(spark, source_dir, expand=False))


def latest_country_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most recent country-years with their anomaly."""
    return reports.latest_rows(_gold(spark, source_dir, COUNTRY), "year", ["country"], 10,
                               ["country", "year", ANOMALY])


def latest_country_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen most recent country-years with anomaly, spread and label."""
    return reports.latest_rows(_gold(spark, source_dir, COUNTRY), "year", ["country"], 15,
                               ["country", "year", ANOMALY, SPREAD, "high_climate_risk"])


def latest_state_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen most recent state-years with anomaly and label."""
    return reports.latest_rows(_gold(spark, source_dir, STATE), "year", ["country", "state"], 15,
                               ["country", "state", "year", ANOMALY, "high_climate_risk"])


def latest_city_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen most recent city readings with rolling mean, anomaly and label."""
    silver = _silver(spark, source_dir, CITY).select("country", "city", "date", "AverageTemperature")
    # The latest readings name the few cities whose indicators are needed.
    latest = reports.latest_rows(silver, "date", ["country", "city"], 15, ["country", "city"]).distinct()
    needed = silver.join(F.broadcast(latest), ["country", "city"], "left_semi")
    return reports.latest_rows(layers.gold_city_levels(needed), "date", ["country", "city"], 15,
                               ["country", "city", "date", ROLLING_LEVEL, ANOMALY, "high_climate_risk"],
                               tie_cols=[ROLLING_LEVEL])


def temperature_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: mean yearly temperature across countries from 1880."""
    return reports.temperature_trend(_gold(spark, source_dir, COUNTRY))


def anomaly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: mean anomaly across countries per year."""
    return reports.anomaly_trend(_gold(spark, source_dir, COUNTRY))


def stress_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: country-by-year risk cells from 1880."""
    return reports.stress_heatmap(_gold(spark, source_dir, COUNTRY))


def anomaly_by_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: anomalies of normal against high-risk country-years."""
    return reports.anomaly_by_risk(_gold(spark, source_dir, COUNTRY))


def yearly_risk_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: reporting countries, high-risk countries and their share."""
    return reports.yearly_risk_share(_gold(spark, source_dir, COUNTRY))


def top_warm_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's three warmest years by anomaly."""
    return reports.top_warm_years(_gold(spark, source_dir, COUNTRY), 3)


def risk_years_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: high-risk years, their share, first and last."""
    return reports.risk_years_by_country(_gold(spark, source_dir, COUNTRY))


def risk_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: longest run of consecutive high-risk years."""
    return reports.risk_streaks(_gold(spark, source_dir, COUNTRY))


def city_warm_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city: longest run of consecutive high-risk months."""
    return reports.warm_spells(_city_levels(spark, source_dir, expand=False))


def latest_country_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's latest year, ranked by anomaly across countries."""
    return reports.latest_status(_written(spark, "gold_country", _gold(spark, source_dir, COUNTRY)))


def state_country_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country level against the mean of its states' levels."""
    return reports.state_country_gap(_gold(spark, source_dir, COUNTRY), _gold(spark, source_dir, STATE))


def state_risk_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country-year: states and high-risk states."""
    return reports.place_risk_rollup(_gold(spark, source_dir, STATE))


def city_risk_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country-year: city readings and cities labelled high risk."""
    return reports.city_risk_rollup(_city_levels(spark, source_dir, expand=False))


def city_stress_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per 5-degree cell and year: cities, readings, high-risk readings and mean anomaly."""
    return regions.stress_map(_city_levels(spark, source_dir, expand=False), regions.city_positions(_silver(spark, source_dir, CITY)))


def regional_warming_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast each country, state and city has warmed since 1880, in degrees per decade."""
    rates = []
    for g in (COUNTRY, STATE, CITY):
        place = F.col(g.place) if g.place else F.lit(None).cast("string")
        found = regions.warming_rates(yearly_mean(_silver(spark, source_dir, g), g.keys), g.keys)
        rates.append(found.select(F.lit(g.name).alias("grain"), "country", place.alias("place"), "years", "degrees_per_decade"))
    return _union(rates)


# Counts whole tables in one pass each, so no table is joined with another.
GRAIN_AGREEMENT = """
SELECT country, year, max(country_risk) AS country_risk, sum(states) AS states, sum(states_at_risk) AS states_at_risk,
       sum(city_readings) AS city_readings, sum(city_readings_at_risk) AS city_readings_at_risk
FROM (SELECT country, year, high_climate_risk AS country_risk, 0L AS states, 0L AS states_at_risk, 0L AS city_readings, 0L AS city_readings_at_risk
      FROM gold_climate_country_indicators
      UNION ALL SELECT country, year, NULL, count(*), count_if(high_climate_risk = 1), 0L, 0L FROM gold_climate_state_indicators GROUP BY country, year
      UNION ALL SELECT country, year, NULL, 0L, 0L, count(*), count_if(high_climate_risk = 1) FROM gold_climate_city_indicators GROUP BY country, year)
GROUP BY country, year"""


def sql_grain_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the gold tables, publish their names, and ask in SQL whether the three grains' labels agree."""
    store = _store(spark, "grain_agreement")
    for g in (COUNTRY, STATE, CITY):
        store.overwrite(_gold(spark, source_dir, g), g.gold_table)
    publish(store)
    return spark.sql(GRAIN_AGREEMENT)


def global_country_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global land level against the mean of country levels, per year."""
    return reports.global_country_gap(_gold(spark, source_dir, GLOBAL), _gold(spark, source_dir, COUNTRY))


def decade_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and decade: years, high-risk years, share, mean and largest anomaly."""
    return reports.decade_risk_summary(_gold(spark, source_dir, COUNTRY))


def anomaly_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate anomaly quantiles per grain."""
    return reports.anomaly_quantiles({"country": _gold(spark, source_dir, COUNTRY), "state": _gold(spark, source_dir, STATE),
                                      "city": _city_levels(spark, source_dir)})


def approx_cities_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct cities and exact rows per country."""
    return reports.approx_cities_per_country(_silver(spark, source_dir, CITY))


def approx_yearly_median_city_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median city reading per year."""
    return reports.approx_yearly_median(_silver(spark, source_dir, CITY))

