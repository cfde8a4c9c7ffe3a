"""DuckDB SQL reference queries for the final output of streaming jobs with no batch equivalent."""

from lotwise.plans.history_sql import HOURLY_COUNTS, NOT_MIRRORED_FILTER
from lotwise.plans.recommendations_sql import RANKED_CANDIDATES

LATEST_COUNTS = f"""
SELECT carpark_id, lot_type, max(timestamp) AS last_timestamp,
       last(available_lots ORDER BY timestamp, available_lots) AS available_lots,
       count(*) AS readings
FROM availability
WHERE carpark_id IS NOT NULL AND lot_type IS NOT NULL AND available_lots BETWEEN 0 AND 5000
  AND {NOT_MIRRORED_FILTER}
GROUP BY ALL"""

CAPACITIES_BY_FEED = """
SELECT carpark_id, source, max_available, if(reported = 0, max_available, reported) AS total_lots,
       reported = 0 AS imputed, first_seen, last_seen
FROM (SELECT carpark_id, source, max(coalesce(available_lots, 0)) AS max_available,
             max(coalesce(total_lots, 0)) AS reported, min(timestamp) AS first_seen,
             max(timestamp) AS last_seen
      FROM availability WHERE lot_type = 'C' AND carpark_id IS NOT NULL GROUP BY ALL)"""

DAILY_BASELINE_ERRORS = f"""
WITH hourly AS ({HOURLY_COUNTS})
SELECT today.carpark_id, today.hour_start::DATE AS reading_date, count(*)::INT AS hours_scored,
       sum(earlier.available_lots - today.available_lots)::BIGINT AS error_sum,
       sqrt(avg(pow(earlier.available_lots - today.available_lots, 2))) AS rmse
FROM hourly today JOIN hourly earlier
  ON earlier.carpark_id = today.carpark_id
 AND earlier.hour_start = today.hour_start - INTERVAL 24 HOUR
GROUP BY ALL"""

STREAMED_RANKINGS = f"""
SELECT * EXCLUDE (normalized_availability, normalized_walk, normalized_rate)
FROM ({RANKED_CANDIDATES})"""
