"""DuckDB reference SQL for the forecast job outputs that do not depend on a trained model."""

from lotwise.plans.history_sql import HOURLY_COUNTS
from lotwise.plans.ingestion_sql import FACT_COLUMNS_SQL, POLL_READINGS

FORECAST_STARTS = f"""
WITH hourly AS ({HOURLY_COUNTS})
SELECT stay_id, asked.carpark_id, target_hour,
       CASE WHEN one.available_lots IS NOT NULL THEN 'observed'
            WHEN two.available_lots IS NOT NULL THEN 'forecast' ELSE 'zero' END AS lag_source,
       coalesce(one.available_lots, two.available_lots, 0) AS base_lots
FROM (SELECT *, date_trunc('hour', start_ts) AS target_hour
      FROM stays JOIN carparks USING (carpark_id) WHERE start_ts IS NOT NULL) asked
LEFT JOIN hourly one
       ON one.carpark_id = asked.carpark_id AND one.hour_start = target_hour - INTERVAL 1 DAY
LEFT JOIN hourly two
       ON two.carpark_id = asked.carpark_id AND two.hour_start = target_hour - INTERVAL 2 DAY"""

_FORECAST_EXPR = """round_even(
    0.75e0 * lag_24 + 0.125e0 * total_lots + isodow(target_hour - to_days(level)) - 1, 0)::INT"""

RECURSIVE_FORECASTS = f"""
WITH RECURSIVE hourly AS ({HOURLY_COUNTS}),
levels AS (
    SELECT stay_id, carpark_id, total_lots, date_trunc('hour', start_ts) AS target_hour,
           unnest(range(8))::INT AS depth
    FROM stays JOIN carparks USING (carpark_id) WHERE start_ts IS NOT NULL),
starts AS (
    SELECT levels.*, available_lots IS NOT NULL AS from_reading, depth AS level,
           coalesce(available_lots, 0) AS lag_24
    FROM levels LEFT JOIN hourly
      ON hourly.carpark_id = levels.carpark_id AND hour_start = target_hour - to_days(depth + 1)
    WHERE from_reading OR depth = 7
    QUALIFY depth = min(depth) OVER (PARTITION BY stay_id)),
steps AS (
    FROM starts
    UNION ALL
    SELECT * REPLACE (level - 1 AS level, {_FORECAST_EXPR} AS lag_24) FROM steps WHERE level > 0)
SELECT stay_id, carpark_id, target_hour, depth, from_reading, lag_24,
       {_FORECAST_EXPR} AS predicted_availability
FROM steps WHERE level = 0"""

NEW_HOURS_AND_BASELINE = f"""
WITH availability AS (
    FROM main.availability
    UNION ALL
    SELECT {FACT_COLUMNS_SQL} FROM ({POLL_READINGS}) ANTI JOIN main.availability USING (source, timestamp)),
hourly AS ({HOURLY_COUNTS})
SELECT now.carpark_id, now.hour_start::DATE AS reading_date, count(*)::INT AS hours_scored,
       avg(now.available_lots) AS mean_actual, count(past.available_lots)::INT AS hours_lagged,
       avg(abs(past.available_lots - now.available_lots)) AS baseline_mae
FROM hourly now LEFT JOIN hourly past
  ON past.carpark_id = now.carpark_id AND past.hour_start = now.hour_start - INTERVAL 1 DAY
WHERE now.carpark_id IN (SELECT carpark_id FROM carparks)
  AND now.hour_start > (SELECT max(timestamp) FROM main.availability)
GROUP BY ALL"""
