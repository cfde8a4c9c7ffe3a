"""DuckDB reference queries for the data cleaning and feature engineering jobs."""

from lotwise.plans.history_sql import HOURLY_COUNTS


def _clean_readings_sql(max_lots: int, agency_expr: str) -> str:
    return f"""
    SELECT carpark_id, timestamp, available_lots, {agency_expr} AS agency, site.area, site.total_lots
    FROM availability reading JOIN carparks site USING (carpark_id)
    WHERE lot_type = 'C' AND available_lots BETWEEN 0 AND {max_lots} AND site.area IS NOT NULL
      AND (reading.agency IS DISTINCT FROM 'HDB' OR source != 'lta')"""


def _with_row_lags(query: str) -> str:
    return f"""
    SELECT *, row_number() OVER site AS seq, lag(available_lots, 1) OVER site AS lag_1,
           lag(available_lots, 24) OVER site AS lag_24,
           lag(available_lots, 168) OVER site AS lag_168, lag(timestamp, 24) OVER site AS lag_time
    FROM ({query})
    WINDOW site AS (PARTITION BY carpark_id ORDER BY timestamp, available_lots, agency)"""


def _with_label_encoding(query: str) -> str:
    return f"""
    SELECT *, (dense_rank() OVER (ORDER BY area) - 1)::INT AS area_encoded,
           (dense_rank() OVER (ORDER BY agency) - 1)::INT AS agency_encoded,
           (dense_rank() OVER (ORDER BY carpark_id) - 1)::INT AS carpark_encoded
    FROM ({query})"""


def _calendar_columns_sql(time: str) -> str:
    return f"""hour({time})::INT AS hour, (isodow({time}) - 1)::INT AS day_of_week,
               (isodow({time}) > 5)::INT AS is_weekend"""


def with_previous_day(query: str, time: str) -> str:
    """Return SQL that adds ``lag_hour`` and its hourly count, ``previous_day``, to ``query``."""
    return f"""
    SELECT wanted.*, hourly.available_lots AS previous_day
    FROM (SELECT *, date_trunc('hour', {time}) - INTERVAL 24 HOUR AS lag_hour FROM ({query})) wanted
    LEFT JOIN ({HOURLY_COUNTS}) hourly
      ON hourly.carpark_id = wanted.carpark_id AND hour_start = lag_hour"""


_SPLIT_EXPR = """if(row_number() OVER (ORDER BY timestamp, carpark_id, seq) <= count(*) OVER () * 4 // 5,
               'train', 'test') AS split"""


def _training_rows_sql(query: str, predicate: str = "lag_24 IS NOT NULL") -> str:
    return f"""
    SELECT carpark_id, seq, timestamp, {_calendar_columns_sql("timestamp")},
           (timestamp::DATE IN ('2025-03-31', '2025-04-18'))::INT AS is_holiday, lag_24, total_lots,
           area_encoded, agency_encoded, carpark_encoded, available_lots, {_SPLIT_EXPR}
    FROM ({_with_label_encoding(f"FROM ({query}) WHERE {predicate}")})"""


CLEAN_READINGS = _clean_readings_sql(
    2870, "coalesce(reading.agency, if(source = 'hdb', 'HDB', NULL))"
)

_WITH_ROW_LAGS = _with_row_lags(CLEAN_READINGS)
_WITH_BOTH_LAGS = with_previous_day(_WITH_ROW_LAGS, "timestamp")
_ONE_HOT_READINGS = _with_label_encoding(
    _with_row_lags(_clean_readings_sql(5000, "site.agency"))
)

CLEANING_OUTCOMES = """
SELECT source, timestamp::DATE AS reading_date,
       CASE WHEN lot_type IS DISTINCT FROM 'C' THEN 'not_car'
            WHEN reading.agency = 'HDB' AND source = 'lta' THEN 'mirrored'
            WHEN available_lots IS NULL THEN 'no_count'
            WHEN available_lots NOT BETWEEN 0 AND 2870 THEN 'out_of_range'
            WHEN site.carpark_id IS NULL THEN 'unknown_site'
            WHEN site.area IS NULL THEN 'no_area' ELSE 'kept' END AS outcome,
       count(*) AS readings, count(DISTINCT reading.carpark_id) AS sites
FROM availability reading LEFT JOIN carparks site USING (carpark_id) GROUP BY ALL"""

ROW_LAGS = f"""
SELECT carpark_id, seq, timestamp, available_lots, lag_1, lag_24, lag_168
FROM ({_WITH_ROW_LAGS}) WHERE seq > 24"""

LABEL_CODES = f"""
SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY label) - 1)::INT AS code,
       label, count(*) AS readings
FROM (SELECT unnest(['area', 'agency', 'carpark_id']) AS feature,
             unnest([area, agency, carpark_id]) AS label
      FROM ({CLEAN_READINGS}))
GROUP BY feature, label"""

SPLIT_SUMMARY = f"""
SELECT CASE WHEN place <= train * 4 // 5 THEN 'fit'
            WHEN place <= train THEN 'validation' ELSE 'test' END AS split,
       count(*) AS readings, count(DISTINCT carpark_id) AS sites,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       sum(available_lots)::BIGINT AS available_sum
FROM (SELECT *, row_number() OVER (ORDER BY timestamp, carpark_id, available_lots) AS place,
             count(*) OVER () * 4 // 5 AS train
      FROM ({CLEAN_READINGS}))
GROUP BY ALL"""

TRAINING_ROWS = _training_rows_sql(_WITH_ROW_LAGS)

UNLAGGED_TRAINING_ROWS = (
    f"SELECT * EXCLUDE (lag_24) FROM ({_training_rows_sql(_WITH_ROW_LAGS, 'true')})"
)

HOUR_LAG_TRAINING_ROWS = _training_rows_sql(
    f"SELECT * REPLACE (previous_day AS lag_24) FROM ({_WITH_BOTH_LAGS})"
)

ONE_HOT_TRAINING_ROWS = f"""
WITH readings AS ({_ONE_HOT_READINGS})
SELECT carpark_id, seq, timestamp, {_calendar_columns_sql("timestamp")}, total_lots, area_encoded,
       agency_encoded, lag_24, carpark_encoded AS site_index,
       (SELECT count(DISTINCT carpark_id) FROM readings)::INT AS site_count, available_lots,
       {_SPLIT_EXPR}
FROM readings WHERE seq > 24"""

NAIVE_FORECAST_ERRORS = f"""
SELECT if(site IS NULL, 'total', 'site') AS scope, coalesce(site, 'all') AS carpark_id,
       count(*) AS test_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       if(count(DISTINCT available_lots) > 1,
          1 - avg(miss * miss) / var_pop(available_lots), NULL) AS r2
FROM (SELECT carpark_id AS site, available_lots, lag_24 - available_lots AS miss
      FROM ({TRAINING_ROWS}) WHERE split = 'test')
GROUP BY ROLLUP (site) HAVING count(*) > 0"""

LAG_MISMATCHES = f"""
SELECT carpark_id, count(*) AS readings,
       count(*) FILTER (date_trunc('hour', lag_time) = lag_hour) AS aligned,
       count(*) - count(previous_day) AS hour_lag_missing,
       count(*) FILTER (lag_24 != previous_day) AS differing,
       avg(abs(lag_24 - previous_day)) AS mean_abs_difference
FROM ({_WITH_BOTH_LAGS}) WHERE seq > 24 GROUP BY ALL"""

PREVIOUS_DAY_COUNTS = f"""
SELECT stay_id, carpark_id, site.carpark_id IS NOT NULL AS known, area, agency, total_lots,
       lag_hour, previous_day AS lag_24
FROM ({with_previous_day("FROM stays", "start_ts")}) LEFT JOIN carparks site USING (carpark_id)"""

SERVING_ROWS = f"""
WITH codes AS (
    SELECT carpark_id, area, agency, carpark_encoded, area_encoded, agency_encoded,
           max(seq) > 24 AS trained
    FROM ({_ONE_HOT_READINGS}) GROUP BY ALL)
SELECT stay_id, {_calendar_columns_sql("start_ts")}, total_lots,
       (SELECT coalesce(min(area_encoded), 0) FROM codes WHERE area = site.area) AS area_encoded,
       (SELECT coalesce(min(agency_encoded), 0) FROM codes
        WHERE agency IS NOT DISTINCT FROM site.agency) AS agency_encoded,
       coalesce(previous_day, 0) AS lag_24,
       (SELECT min(carpark_encoded) FROM codes
        WHERE carpark_id = site.carpark_id AND trained) AS site_index,
       previous_day IS NOT NULL AS lag_observed
FROM ({with_previous_day("FROM stays", "start_ts")}) JOIN carparks site USING (carpark_id)
WHERE start_ts IS NOT NULL"""

CALENDAR_FEATURES = f"""
SELECT carpark_id, timestamp, available_lots, timestamp::DATE AS reading_date,
       hour(timestamp)::INT AS hour, minute(timestamp)::INT AS minute,
       (isodow(timestamp) - 1)::INT AS day_of_week, (day_of_week >= 5)::INT AS is_weekend,
       EXISTS (FROM public_holidays WHERE holiday_date = timestamp::DATE)::INT AS is_holiday,
       (SELECT min(h.holiday_name) FROM public_holidays h WHERE holiday_date = timestamp::DATE)
           AS holiday_name,
       EXISTS (FROM public_holidays WHERE year(holiday_date) = year(timestamp)) AS year_covered
FROM ({CLEAN_READINGS})"""
