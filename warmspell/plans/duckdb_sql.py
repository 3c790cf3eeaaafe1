"""DuckDB SQL stating what the deterministic queries return.

Each constant is one query's result, written independently of the Spark code
over views named after the raw inputs (``global_readings``,
``country_readings``, ``state_readings``, ``city_readings``,
``city_revisions``).  The tests run them in DuckDB and compare with the Spark
queries.  Approximate, sampled and model-based queries have none.
"""

from __future__ import annotations


def _valid_date(col: str) -> str:
    """DuckDB expression: the date a month text names, or NULL (see functions.dates)."""
    t = rf"regexp_replace({col}, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([T ].*)?)?)?') THEN "
            f"try_cast(try_strptime(regexp_extract({t}, '^([0-9]{{4}})', 1) || '-' || "
            f"coalesce(nullif(regexp_extract({t}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1') || '-' || "
            f"coalesce(nullif(regexp_extract({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1'), "
            f"'%Y-%m-%d') AS DATE) END")


D = _valid_date("dt")

SILVER_GLOBAL_CTE = f"""silver_global AS (
  SELECT LandAverageTemperature, LandAverageTemperatureUncertainty, LandMaxTemperature,
         LandMaxTemperatureUncertainty, LandMinTemperature, LandMinTemperatureUncertainty,
         LandAndOceanAverageTemperature, LandAndOceanAverageTemperatureUncertainty, {D} AS date
  FROM global_readings WHERE {D} IS NOT NULL)"""

SILVER_COUNTRY_CTE = f"""silver_country AS (
  SELECT AverageTemperature, AverageTemperatureUncertainty, Country AS country, {D} AS date
  FROM country_readings WHERE {D} IS NOT NULL AND Country IS NOT NULL)"""

SILVER_STATE_CTE = f"""silver_state AS (
  SELECT AverageTemperature, AverageTemperatureUncertainty, State AS state, Country AS country, {D} AS date
  FROM state_readings WHERE {D} IS NOT NULL AND State IS NOT NULL AND Country IS NOT NULL)"""

SILVER_CITY_CTE = f"""silver_city AS (
  SELECT AverageTemperature, AverageTemperatureUncertainty, City AS city, Country AS country,
         Latitude AS latitude, Longitude AS longitude, {D} AS date
  FROM city_readings WHERE {D} IS NOT NULL AND City IS NOT NULL AND Country IS NOT NULL)"""

RISK = ("CASE WHEN temperature_anomaly > anomaly_stddev AND NOT isnan(temperature_anomaly) "
        "AND NOT isnan(anomaly_stddev) THEN 1 ELSE 0 END")


def _yearly_gold_ctes(name: str, silver: str, keys: str, value: str = "AverageTemperature") -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    key_cols = f"{keys}, " if keys else ""
    return f"""{name}_levels AS (
  SELECT {key_cols}CAST(year(date) AS INTEGER) AS year, avg({value}) AS avg_yearly_temperature
  FROM {silver} GROUP BY ALL),
{name}_based AS (
  SELECT *, avg(avg_yearly_temperature) OVER ({part}) AS historical_avg_temperature FROM {name}_levels),
{name}_anom AS (
  SELECT *, avg_yearly_temperature - historical_avg_temperature AS temperature_anomaly FROM {name}_based),
{name}_spread AS (
  SELECT *, stddev_samp(temperature_anomaly) OVER ({part}) AS anomaly_stddev FROM {name}_anom),
{name} AS (
  SELECT {key_cols}year, avg_yearly_temperature, historical_avg_temperature, temperature_anomaly,
         anomaly_stddev, {RISK} AS high_climate_risk
  FROM {name}_spread)"""


GOLD_COUNTRY_CTES = SILVER_COUNTRY_CTE + ",\n" + _yearly_gold_ctes("gold_country", "silver_country", "country")
GOLD_STATE_CTES = SILVER_STATE_CTE + ",\n" + _yearly_gold_ctes("gold_state", "silver_state", "country, state")
GOLD_GLOBAL_CTES = SILVER_GLOBAL_CTE + ",\n" + _yearly_gold_ctes(
    "gold_global", "silver_global", "", "LandAverageTemperature")


def _city_gold_ctes(silver: str, name: str = "gold_city") -> str:
    order = ("date, AverageTemperature ASC NULLS FIRST, AverageTemperatureUncertainty ASC NULLS FIRST, "
             "latitude ASC NULLS FIRST, longitude ASC NULLS FIRST")
    return f"""{name}_rolling AS (
  SELECT *, avg(AverageTemperature) OVER (PARTITION BY country, city ORDER BY {order}
                                          ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12_month_avg_temp
  FROM {silver}),
{name}_based AS (
  SELECT *, avg(rolling_12_month_avg_temp) OVER (PARTITION BY country, city) AS historical_avg_temperature
  FROM {name}_rolling),
{name}_anom AS (
  SELECT *, rolling_12_month_avg_temp - historical_avg_temperature AS temperature_anomaly FROM {name}_based),
{name}_spread AS (
  SELECT *, stddev_samp(temperature_anomaly) OVER (PARTITION BY country, city) AS anomaly_stddev FROM {name}_anom),
{name} AS (
  SELECT country, city, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         AverageTemperature, AverageTemperatureUncertainty, latitude, longitude, rolling_12_month_avg_temp,
         historical_avg_temperature, temperature_anomaly, anomaly_stddev, {RISK} AS high_climate_risk
  FROM {name}_spread)"""


GOLD_CITY_CTES = SILVER_CITY_CTE + ",\n" + _city_gold_ctes("silver_city")

SILVER_GLOBAL = f"WITH {SILVER_GLOBAL_CTE} SELECT * FROM silver_global"
SILVER_COUNTRY = f"WITH {SILVER_COUNTRY_CTE} SELECT * FROM silver_country"
SILVER_STATE = f"WITH {SILVER_STATE_CTE} SELECT * FROM silver_state"
SILVER_CITY = f"WITH {SILVER_CITY_CTE} SELECT * FROM silver_city"
GOLD_COUNTRY = f"WITH {GOLD_COUNTRY_CTES} SELECT * FROM gold_country"
GOLD_STATE = f"WITH {GOLD_STATE_CTES} SELECT * FROM gold_state"
GOLD_CITY = f"WITH {GOLD_CITY_CTES} SELECT * FROM gold_city"
GOLD_GLOBAL = f"WITH {GOLD_GLOBAL_CTES} SELECT * FROM gold_global"

RAW_ROW_COUNTS = """
SELECT 'global_readings' AS source, count(*) AS rows FROM global_readings
UNION ALL SELECT 'country_readings', count(*) FROM country_readings
UNION ALL SELECT 'state_readings', count(*) FROM state_readings
UNION ALL SELECT 'city_readings', count(*) FROM city_readings"""

_REJECT_PARTS = [
    ("global_readings", "NULL", "NULL", "LandAverageTemperature", "FALSE"),
    ("country_readings", "Country", "NULL", "AverageTemperature", "Country IS NULL"),
    ("state_readings", "Country", "State", "AverageTemperature", "State IS NULL OR Country IS NULL"),
    ("city_readings", "Country", "City", "AverageTemperature", "City IS NULL OR Country IS NULL"),
]


def _reason(missing: str) -> str:
    return f"CASE WHEN {D} IS NULL THEN 'invalid_date' WHEN {missing} THEN 'missing_place' END"


REJECTED_READINGS = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{src}' AS source, {_reason(missing)} AS reason, dt,
       CAST({country} AS VARCHAR) AS country, CAST({place} AS VARCHAR) AS place, {temp} AS temperature
       FROM {src}) WHERE reason IS NOT NULL"""
    for src, country, place, temp, missing in _REJECT_PARTS)

CLEANING_SUMMARY = "\nUNION ALL\n".join(
    f"""SELECT '{src}' AS source, count(*) AS rows_read,
       count(*) FILTER (WHERE {_reason(missing)} IS NULL) AS rows_kept,
       count(*) FILTER (WHERE {_reason(missing)} = 'invalid_date') AS invalid_date,
       count(*) FILTER (WHERE {_reason(missing)} = 'missing_place') AS missing_place,
       count(*) FILTER (WHERE {_reason(missing)} IS NULL AND {temp} IS NULL) AS null_temperature
       FROM {src}"""
    for src, country, place, temp, missing in _REJECT_PARTS)

DUPLICATE_READINGS = f"""WITH {SILVER_COUNTRY_CTE}, {SILVER_STATE_CTE}, {SILVER_CITY_CTE},
allrows AS (
  SELECT 'country_readings' AS source, country, CAST(NULL AS VARCHAR) AS place, date, AverageTemperature FROM silver_country
  UNION ALL SELECT 'state_readings', country, state, date, AverageTemperature FROM silver_state
  UNION ALL SELECT 'city_readings', country, city, date, AverageTemperature FROM silver_city)
SELECT source, country, place, date, count(*) AS copies, count(DISTINCT AverageTemperature) AS distinct_values
FROM allrows GROUP BY source, country, place, date HAVING count(*) >= 2"""

PLACE_COVERAGE = f"""WITH {SILVER_COUNTRY_CTE}, {SILVER_STATE_CTE}, {SILVER_CITY_CTE},
allrows AS (
  SELECT 'country_readings' AS source, country, CAST(NULL AS VARCHAR) AS place, date, AverageTemperature FROM silver_country
  UNION ALL SELECT 'state_readings', country, state, date, AverageTemperature FROM silver_state
  UNION ALL SELECT 'city_readings', country, city, date, AverageTemperature FROM silver_city)
SELECT source, country, place, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       count(AverageTemperature) AS readings,
       CAST(date_diff('month', date_trunc('month', min(date)), date_trunc('month', max(date))) + 1
            - count(DISTINCT date_trunc('month', date)) AS BIGINT) AS missing_months
FROM allrows GROUP BY source, country, place"""

COUNTRY_RISK_BALANCE = f"WITH {GOLD_COUNTRY_CTES} SELECT high_climate_risk, count(*) AS count FROM gold_country GROUP BY 1"
STATE_RISK_BALANCE = f"WITH {GOLD_STATE_CTES} SELECT high_climate_risk, count(*) AS count FROM gold_state GROUP BY 1"
CITY_RISK_BALANCE = f"WITH {GOLD_CITY_CTES} SELECT high_climate_risk, count(*) AS count FROM gold_city GROUP BY 1"

LATEST_COUNTRY_ANOMALIES = f"""WITH {GOLD_COUNTRY_CTES}
SELECT country, year, temperature_anomaly FROM gold_country ORDER BY year DESC, country ASC LIMIT 10"""

LATEST_COUNTRY_LABELS = f"""WITH {GOLD_COUNTRY_CTES}
SELECT country, year, temperature_anomaly, anomaly_stddev, high_climate_risk
FROM gold_country ORDER BY year DESC, country ASC LIMIT 15"""

LATEST_STATE_LABELS = f"""WITH {GOLD_STATE_CTES}
SELECT country, state, year, temperature_anomaly, high_climate_risk
FROM gold_state ORDER BY year DESC, country ASC, state ASC LIMIT 15"""

LATEST_CITY_LABELS = f"""WITH {GOLD_CITY_CTES}
SELECT country, city, date, rolling_12_month_avg_temp, temperature_anomaly, high_climate_risk
FROM gold_city ORDER BY date DESC, country ASC, city ASC, rolling_12_month_avg_temp ASC NULLS FIRST LIMIT 15"""

TEMPERATURE_TREND = f"""WITH {GOLD_COUNTRY_CTES}
SELECT year, avg(avg_yearly_temperature) AS avg_temperature, count(*) AS countries
FROM gold_country WHERE year >= 1880 GROUP BY year"""

ANOMALY_TREND = f"""WITH {GOLD_COUNTRY_CTES}
SELECT year, avg(temperature_anomaly) AS avg_anomaly, count(*) AS countries FROM gold_country GROUP BY year"""

STRESS_HEATMAP = f"""WITH {GOLD_COUNTRY_CTES}
SELECT country, year, high_climate_risk, temperature_anomaly FROM gold_country WHERE year >= 1880"""

ANOMALY_BY_RISK = f"""WITH {GOLD_COUNTRY_CTES}
SELECT high_climate_risk, count(*) AS periods, avg(temperature_anomaly) AS avg_anomaly,
       min(temperature_anomaly) AS min_anomaly, max(temperature_anomaly) AS max_anomaly
FROM gold_country GROUP BY high_climate_risk"""

YEARLY_RISK_SHARE = f"""WITH {GOLD_COUNTRY_CTES}
SELECT year, count(*) AS countries, count(*) FILTER (WHERE high_climate_risk = 1) AS at_risk,
       (count(*) FILTER (WHERE high_climate_risk = 1))::DOUBLE / count(*) AS risk_share
FROM gold_country GROUP BY year"""

TOP_WARM_YEARS = f"""WITH {GOLD_COUNTRY_CTES},
ranked AS (
  SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY temperature_anomaly DESC, year DESC)
                       AS INTEGER) AS rank, year, temperature_anomaly, high_climate_risk
  FROM gold_country WHERE temperature_anomaly IS NOT NULL AND NOT isnan(temperature_anomaly))
SELECT * FROM ranked WHERE rank <= 3"""

RISK_YEARS_BY_COUNTRY = f"""WITH {GOLD_COUNTRY_CTES}
SELECT country, count(*) AS years, count(*) FILTER (WHERE high_climate_risk = 1) AS risk_years,
       (count(*) FILTER (WHERE high_climate_risk = 1))::DOUBLE / count(*) AS risk_share,
       min(year) FILTER (WHERE high_climate_risk = 1) AS first_risk_year,
       max(year) FILTER (WHERE high_climate_risk = 1) AS last_risk_year
FROM gold_country GROUP BY country"""

RISK_STREAKS = f"""WITH {GOLD_COUNTRY_CTES},
flagged AS (
  SELECT country, year, year - row_number() OVER (PARTITION BY country ORDER BY year) AS island
  FROM gold_country WHERE high_climate_risk = 1),
runs AS (SELECT country, island, count(*) AS len, min(year) AS start FROM flagged GROUP BY country, island),
best AS (
  SELECT country, max(len) AS longest, count(*) AS streaks,
         arg_min(start, [-len, start]) AS start
  FROM runs GROUP BY country)
SELECT c.country, CAST(coalesce(b.longest, 0) AS INTEGER) AS longest_streak,
       CAST(b.start AS INTEGER) AS streak_start, CAST(coalesce(b.streaks, 0) AS BIGINT) AS streaks
FROM (SELECT DISTINCT country FROM gold_country) c LEFT JOIN best b USING (country)"""

LATEST_COUNTRY_STATUS = f"""WITH {GOLD_COUNTRY_CTES},
latest AS (
  SELECT country, year, avg_yearly_temperature, temperature_anomaly, high_climate_risk
  FROM gold_country QUALIFY row_number() OVER (PARTITION BY country ORDER BY year DESC) = 1),
ranked AS (
  SELECT country, CAST(rank() OVER (ORDER BY temperature_anomaly DESC) AS INTEGER) AS warm_rank
  FROM latest WHERE temperature_anomaly IS NOT NULL AND NOT isnan(temperature_anomaly))
SELECT l.*, r.warm_rank FROM latest l LEFT JOIN ranked r USING (country)"""

STATE_COUNTRY_GAP = f"""WITH {GOLD_COUNTRY_CTES}, {GOLD_STATE_CTES},
states AS (SELECT country, year, count(*) AS states, avg(avg_yearly_temperature) AS state_mean
           FROM gold_state GROUP BY country, year)
SELECT s.country, s.year, s.states, s.state_mean, c.avg_yearly_temperature AS country_level,
       s.state_mean - c.avg_yearly_temperature AS gap
FROM states s JOIN gold_country c ON s.country = c.country AND s.year = c.year"""

STATE_RISK_ROLLUP = f"""WITH {GOLD_STATE_CTES}
SELECT country, year, count(*) AS states, count(*) FILTER (WHERE high_climate_risk = 1) AS at_risk,
       (count(*) FILTER (WHERE high_climate_risk = 1))::DOUBLE / count(*) AS risk_share
FROM gold_state GROUP BY country, year"""

CITY_RISK_ROLLUP = f"""WITH {GOLD_CITY_CTES}
SELECT country, year, count(*) AS readings, count(*) FILTER (WHERE high_climate_risk = 1) AS risk_readings,
       count(DISTINCT city) AS cities, count(DISTINCT city) FILTER (WHERE high_climate_risk = 1) AS risk_cities
FROM gold_city GROUP BY country, year"""

_COMPLETE = ("year IS NOT NULL AND avg_yearly_temperature IS NOT NULL AND NOT isnan(avg_yearly_temperature) "
             "AND historical_avg_temperature IS NOT NULL AND NOT isnan(historical_avg_temperature) "
             "AND temperature_anomaly IS NOT NULL AND NOT isnan(temperature_anomaly) "
             "AND high_climate_risk IS NOT NULL")

COUNTRY_FEATURE_VECTORS = f"""WITH {GOLD_COUNTRY_CTES}
SELECT country, year,
       [year::DOUBLE, avg_yearly_temperature, historical_avg_temperature, temperature_anomaly] AS features,
       high_climate_risk
FROM gold_country WHERE {_COMPLETE}"""

_SPLIT = "CASE WHEN ('0x' || substr(md5('42|' || country || '|' || CAST(year AS VARCHAR)), 1, 8))::UBIGINT % 100 < 80 THEN 'train' ELSE 'test' END"

COUNTRY_KEYED_SPLIT = f"""WITH {GOLD_COUNTRY_CTES}
SELECT country, year, {_SPLIT} AS split FROM gold_country WHERE {_COMPLETE}"""

_WINNERS_CTES = f"""valid_revisions AS (
  SELECT *, {D} AS date FROM city_revisions WHERE {D} IS NOT NULL AND City IS NOT NULL AND Country IS NOT NULL),
winners AS (
  SELECT * FROM valid_revisions
  QUALIFY row_number() OVER (PARTITION BY Country, City, date ORDER BY issued_at DESC, revision_id DESC) = 1)"""

_REVISION_CTES = _WINNERS_CTES + f""",
upserted AS (
  SELECT s.* FROM silver_city s
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.Country = s.country AND w.City = s.city AND w.date = s.date)
  UNION ALL
  SELECT AverageTemperature, AverageTemperatureUncertainty, City, Country, Latitude, Longitude, date FROM winners)"""

CITY_REVISION_UPSERT = f"WITH {SILVER_CITY_CTE}, {_REVISION_CTES} SELECT * FROM upserted"

CITY_INDICATORS_AFTER_REVISIONS = (f"WITH {SILVER_CITY_CTE}, {_REVISION_CTES}, {_city_gold_ctes('upserted')} "
                                   f"SELECT * FROM gold_city")

CITY_READING_HISTORY = f"""WITH {SILVER_CITY_CTE}, {_WINNERS_CTES},
versions AS (
  SELECT Country, City, date, timezone('UTC', issued_at) AS issued, revision_id, AverageTemperature, AverageTemperatureUncertainty, Latitude, Longitude
  FROM valid_revisions QUALIFY row_number() OVER (PARTITION BY Country, City, date, issued_at ORDER BY revision_id DESC) = 1)
SELECT country, city, date, AverageTemperature, AverageTemperatureUncertainty, latitude, longitude, CAST(NULL AS BIGINT) AS revision_id,
       CAST(NULL AS TIMESTAMP) AS valid_from,
       (SELECT min(issued) FROM versions v WHERE v.Country = s.country AND v.City = s.city AND v.date = s.date) AS valid_to
FROM silver_city s
UNION ALL
SELECT Country, City, date, AverageTemperature, AverageTemperatureUncertainty, Latitude, Longitude, revision_id, issued,
       (SELECT min(l.issued) FROM versions l WHERE l.Country = v.Country AND l.City = v.City AND l.date = v.date AND l.issued > v.issued)
FROM versions v"""

WARM_MONTH_ALERTS = f"""WITH {SILVER_CITY_CTE}, {_WINNERS_CTES},
norms AS (
  SELECT country, city, month(date) AS season, avg(AverageTemperature) AS mean, stddev_samp(AverageTemperature) AS spread
  FROM silver_city WHERE NOT isnan(AverageTemperature) GROUP BY ALL)
SELECT n.country, n.city, w.date, timezone('UTC', w.issued_at) AS issued_at, w.AverageTemperature, mean AS historical_avg_temperature,
       w.AverageTemperature - mean AS temperature_anomaly, spread AS anomaly_stddev
FROM winners w JOIN norms n ON w.Country = n.country AND w.City = n.city AND month(w.date) = season
WHERE w.date >= DATE '2016-01-01' AND NOT isnan(w.AverageTemperature) AND w.AverageTemperature - mean > spread"""

REVISION_DEDUP_STREAM = """SELECT revision_id, timezone('UTC', issued_at) AS issued_at, dt, AverageTemperature,
       AverageTemperatureUncertainty, City, Country, Latitude, Longitude
FROM city_revisions QUALIFY row_number() OVER (PARTITION BY revision_id) = 1"""

REVISION_ARRIVALS_DAILY = f"""WITH msgs AS (
  SELECT *, {D} AS date, CAST(timezone('UTC', issued_at) AS DATE) AS day
  FROM (SELECT * FROM city_revisions QUALIFY row_number() OVER (PARTITION BY revision_id) = 1)),
flags AS (
  SELECT day, date IS NOT NULL AND City IS NOT NULL AND Country IS NOT NULL AS ok, date FROM msgs)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE NOT ok) AS invalid,
       count(*) FILTER (WHERE ok AND date >= DATE '2016-01-01') AS new_months,
       count(*) FILTER (WHERE ok AND date < DATE '2016-01-01') AS corrections,
       count(*) FILTER (WHERE ok AND date >= DATE '2016-01-01' AND date_diff('day', last_day(date), day) > 60) AS late
FROM flags GROUP BY day"""

LATEST_CITY_MONTH_STREAM = f"""WITH {_WINNERS_CTES}
SELECT Country AS country, City AS city, date, AverageTemperature, timezone('UTC', issued_at) AS issued_at FROM winners
QUALIFY row_number() OVER (PARTITION BY Country, City ORDER BY date DESC) = 1"""

STREAMING_CITY_INGEST = "SELECT * FROM city_readings"

_TEST_ROWS = f"(SELECT count(*) FROM gold_country WHERE {_COMPLETE} AND {_SPLIT} = 'test')"

CLIMATE_REFRESH = f"""WITH {GOLD_COUNTRY_CTES}, {GOLD_STATE_CTES}, {SILVER_GLOBAL_CTE}, {GOLD_CITY_CTES}
SELECT 'bronze_global_temperatures' AS "table", (SELECT count(*) FROM global_readings) AS rows
UNION ALL SELECT 'bronze_land_temperatures_country', (SELECT count(*) FROM country_readings)
UNION ALL SELECT 'bronze_land_temperatures_state', (SELECT count(*) FROM state_readings)
UNION ALL SELECT 'bronze_land_temperatures_city', (SELECT count(*) FROM city_readings)
UNION ALL SELECT 'silver_global_temperatures', (SELECT count(*) FROM silver_global)
UNION ALL SELECT 'silver_land_temperatures_country', (SELECT count(*) FROM silver_country)
UNION ALL SELECT 'silver_land_temperatures_state', (SELECT count(*) FROM silver_state)
UNION ALL SELECT 'silver_land_temperatures_city', (SELECT count(*) FROM silver_city)
UNION ALL SELECT 'gold_climate_country_indicators', (SELECT count(*) FROM gold_country)
UNION ALL SELECT 'gold_climate_state_indicators', (SELECT count(*) FROM gold_state)
UNION ALL SELECT 'gold_climate_city_indicators', (SELECT count(*) FROM gold_city)
UNION ALL SELECT 'gold_country_climate_predictions', {_TEST_ROWS}"""

GLOBAL_COUNTRY_GAP = f"""WITH {GOLD_COUNTRY_CTES}, {GOLD_GLOBAL_CTES},
countries AS (SELECT year, count(*) AS countries, avg(avg_yearly_temperature) AS country_mean
              FROM gold_country GROUP BY year)
SELECT c.year, c.countries, c.country_mean, g.avg_yearly_temperature AS global_level,
       c.country_mean - g.avg_yearly_temperature AS gap
FROM countries c JOIN gold_global g ON c.year = g.year"""

DECADE_RISK_SUMMARY = f"""WITH {GOLD_COUNTRY_CTES}
SELECT country, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*) AS years,
       count(*) FILTER (WHERE high_climate_risk = 1) AS risk_years,
       (count(*) FILTER (WHERE high_climate_risk = 1))::DOUBLE / count(*) AS risk_share,
       avg(temperature_anomaly) FILTER (WHERE NOT isnan(temperature_anomaly)) AS avg_anomaly,
       max(temperature_anomaly) FILTER (WHERE NOT isnan(temperature_anomaly)) AS max_anomaly
FROM gold_country GROUP BY ALL"""

STATE_KEYED_SPLIT = f"""WITH {GOLD_STATE_CTES}
SELECT country, state, year,
       CASE WHEN ('0x' || substr(md5('42|' || country || '|' || state || '|' || CAST(year AS VARCHAR)), 1, 8))::UBIGINT
                 % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM gold_state WHERE {_COMPLETE}"""

REVISION_LABEL_SHIFT = f"""WITH {SILVER_CITY_CTE}, {_REVISION_CTES},
{_city_gold_ctes("silver_city", "gold_before")}, {_city_gold_ctes("upserted", "gold_after")},
changed AS (SELECT DISTINCT Country AS country, City AS city FROM winners),
b AS (SELECT country, city, count(*) AS readings_before, count(*) FILTER (WHERE high_climate_risk = 1) AS risk_before
      FROM gold_before SEMI JOIN changed USING (country, city) GROUP BY ALL),
a AS (SELECT country, city, count(*) AS readings_after, count(*) FILTER (WHERE high_climate_risk = 1) AS risk_after
      FROM gold_after SEMI JOIN changed USING (country, city) GROUP BY ALL)
SELECT coalesce(b.country, a.country) AS country, coalesce(b.city, a.city) AS city,
       coalesce(readings_before, 0) AS readings_before, coalesce(risk_before, 0) AS risk_before,
       coalesce(readings_after, 0) AS readings_after, coalesce(risk_after, 0) AS risk_after,
       coalesce(risk_after, 0) - coalesce(risk_before, 0) AS risk_change
FROM b FULL OUTER JOIN a ON b.country = a.country AND b.city = a.city"""

CITY_WARM_SPELLS = f"""
WITH gold AS ({GOLD_CITY}),
months AS (SELECT country, city, date_trunc('month', date)::DATE AS m, bool_or(high_climate_risk = 1) AS warm
           FROM gold GROUP BY ALL),
runs AS (SELECT country, city, m - to_months(CAST(row_number() OVER (PARTITION BY country, city ORDER BY m) AS INT)) AS run, m
         FROM months WHERE warm),
spells AS (SELECT country, city, count(*) AS len, min(m) AS start FROM runs GROUP BY country, city, run)
SELECT c.country, c.city, coalesce(max(len), 0)::INT AS longest_spell, arg_min(start, (-len, start)) AS spell_start,
       count(len) AS spells
FROM (SELECT DISTINCT country, city FROM gold) c LEFT JOIN spells s ON c.country = s.country AND c.city = s.city
GROUP BY c.country, c.city
"""

# The indicators of every country-year recomputed from the readings up to that year.
AS_OF_RISK_LABELS = f"""WITH {GOLD_COUNTRY_CTES},
seen AS (
  SELECT now.country, now.year AS as_of, past.year, past.avg_yearly_temperature AS level
  FROM gold_country_levels now JOIN gold_country_levels past ON past.country = now.country AND past.year <= now.year),
based AS (SELECT *, avg(level) OVER (PARTITION BY country, as_of) AS baseline FROM seen),
spread AS (SELECT *, stddev_samp(level - baseline) OVER (PARTITION BY country, as_of) AS spread FROM based)
SELECT country, year, avg_yearly_temperature, baseline AS baseline_as_of, level - baseline AS anomaly_as_of,
       CASE WHEN level - baseline > spread AND NOT isnan(level - baseline) AND NOT isnan(spread) THEN 1 ELSE 0 END AS risk_as_of,
       high_climate_risk
FROM spread JOIN gold_country USING (country, year) WHERE year = as_of"""

_SPELLED = f"""{SILVER_COUNTRY_CTE}, {SILVER_STATE_CTE}, {SILVER_CITY_CTE},
spelled AS (
  SELECT 'country_readings' AS source, country, CAST(NULL AS VARCHAR) AS place FROM silver_country
  UNION ALL SELECT 'state_readings', country, state FROM silver_state
  UNION ALL SELECT 'city_readings', country, city FROM silver_city),
keyed AS (
  SELECT *, lower(trim(country, E' \\t\\n\\r')) AS ck, lower(trim(place, E' \\t\\n\\r')) AS pk FROM spelled)"""

PLACE_NAME_REPAIR = f"""WITH {_SPELLED},
countries AS (
  SELECT ck, country AS repaired_country FROM keyed GROUP BY ck, country
  QUALIFY row_number() OVER (PARTITION BY ck ORDER BY count(*) DESC, country) = 1),
places AS (
  SELECT source, ck, pk, place AS repaired_place FROM keyed WHERE place IS NOT NULL GROUP BY source, ck, pk, place
  QUALIFY row_number() OVER (PARTITION BY source, ck, pk ORDER BY count(*) DESC, place) = 1)
SELECT source, country, place, repaired_country, repaired_place, count(*) AS rows
FROM keyed JOIN countries USING (ck) LEFT JOIN places USING (source, ck, pk) GROUP BY ALL"""

CITY_MONTHLY_PANEL = f"""WITH {SILVER_CITY_CTE},
spans AS (
  SELECT country, city, unnest(generate_series(CAST(date_trunc('month', min(date)) AS DATE), max(date), INTERVAL 1 MONTH)) AS month
  FROM silver_city GROUP BY country, city),
means AS (
  SELECT country, city, date_trunc('month', date) AS month, count(*) AS readings, avg(AverageTemperature) AS mean
  FROM silver_city WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature) GROUP BY ALL)
SELECT country, city, CAST(month AS DATE) AS month, coalesce(readings, 0) AS readings,
       coalesce(mean, avg(mean) OVER (PARTITION BY country, city, month(month))) AS temperature
FROM spans LEFT JOIN means USING (country, city, month)"""

_COORDINATE = "CASE WHEN regexp_full_match({0}, '([0-9]+[.]?[0-9]*|[.][0-9]+)[{1}]') THEN CAST(left({0}, -1) AS DOUBLE) END"

CITY_STRESS_MAP = f"""WITH {GOLD_CITY_CTES},
placed AS (
  SELECT country, city, latitude, longitude, count(*) AS n,
         {_COORDINATE.format('latitude', 'NS')} * CASE WHEN latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
         {_COORDINATE.format('longitude', 'EW')} * CASE WHEN longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
  FROM silver_city GROUP BY ALL),
positions AS (
  SELECT country, city, CASE WHEN lat = 90 THEN 85 ELSE floor(lat / 5) * 5 END AS lat_cell,
         CASE WHEN lon = 180 THEN -180 ELSE floor(lon / 5) * 5 END AS lon_cell
  FROM placed WHERE abs(lat) <= 90 AND abs(lon) <= 180
  QUALIFY row_number() OVER (PARTITION BY country, city ORDER BY n DESC, latitude, longitude) = 1)
SELECT CAST(lat_cell AS INTEGER) AS lat_cell, CAST(lon_cell AS INTEGER) AS lon_cell, year, count(DISTINCT (country, city)) AS cities,
       count(*) AS readings, count(*) FILTER (WHERE high_climate_risk = 1) AS risk_readings, avg(temperature_anomaly) AS avg_anomaly
FROM gold_city LEFT JOIN positions USING (country, city) GROUP BY ALL"""

# The slope written out from its sums, around the middle of the span.
REGIONAL_WARMING_RATES = f"""WITH {GOLD_COUNTRY_CTES}, {GOLD_STATE_CTES}, {SILVER_CITY_CTE},
levels AS (
  SELECT 'country' AS grain, country, CAST(NULL AS VARCHAR) AS place, year, avg_yearly_temperature AS level FROM gold_country
  UNION ALL SELECT 'state', country, state, year, avg_yearly_temperature FROM gold_state
  UNION ALL SELECT 'city', country, city, year(date), avg(AverageTemperature) FROM silver_city GROUP BY ALL),
used AS (
  SELECT *, year - avg(year) OVER place AS x, level - avg(level) OVER place AS y
  FROM levels WHERE year >= 1880 AND level IS NOT NULL AND NOT isnan(level) WINDOW place AS (PARTITION BY grain, country, place))
SELECT grain, country, place, count(*) AS years, CASE WHEN count(*) > 1 THEN 10 * sum(x * y) / sum(x * x) END AS degrees_per_decade
FROM used GROUP BY grain, country, place"""

SQL_GRAIN_AGREEMENT = f"""WITH {GOLD_COUNTRY_CTES}, {GOLD_STATE_CTES}, {GOLD_CITY_CTES},
s AS (SELECT country, year, count(*) AS n, count(*) FILTER (WHERE high_climate_risk = 1) AS hot FROM gold_state GROUP BY ALL),
c AS (SELECT country, year, count(*) AS n, count(*) FILTER (WHERE high_climate_risk = 1) AS hot FROM gold_city GROUP BY ALL)
SELECT country, year, high_climate_risk AS country_risk, coalesce(s.n, 0) AS states, coalesce(s.hot, 0) AS states_at_risk,
       coalesce(c.n, 0) AS city_readings, coalesce(c.hot, 0) AS city_readings_at_risk
FROM gold_country FULL JOIN s USING (country, year) FULL JOIN c USING (country, year)"""
