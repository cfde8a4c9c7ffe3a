"""DuckDB reference SQL for the exact (non-approximate) monitoring reports."""

from lotwise.plans.history_sql import HOURLY_COUNTS

_READINGS_WITH_HOUR = (
    "SELECT *, date_trunc('hour', timestamp) AS clock_hour FROM availability"
)

BACKFILL_TICKS = f"""
WITH timed AS ({_READINGS_WITH_HOUR}),
spans AS (
    SELECT source, min(timestamp) AS start,
           ceil((epoch_us(max(timestamp)) - epoch_us(start)) / 3600e6)::BIGINT AS steps
    FROM timed GROUP BY source),
ticks AS (SELECT source, start + to_hours(unnest(range(1, steps + 1))) AS tick FROM spans),
lives AS (
    SELECT source, carpark_id, min(clock_hour) AS born, max(clock_hour) AS gone
    FROM timed WHERE carpark_id IS NOT NULL GROUP BY ALL),
seen AS (SELECT source, clock_hour, count(DISTINCT carpark_id) AS sites FROM timed GROUP BY ALL)
SELECT t.source, tick, sites IS NULL AS refetch, coalesce(sites, 0) AS sites_seen,
       (SELECT count(*) FROM lives
        WHERE source = t.source AND date_trunc('hour', tick) BETWEEN born AND gone) AS sites_due,
       t.source || '_avail_' || strftime(tick, '%Y-%m-%d_%H-%M-%S') AS file_stem
FROM ticks t LEFT JOIN seen ON seen.source = t.source AND clock_hour = date_trunc('hour', tick)"""

TIME_RANGE_PROFILE = f"""
SELECT if(feed IS NULL, 'total', 'feed') AS scope, coalesce(feed, 'all') AS source, * EXCLUDE (feed)
FROM (SELECT source AS feed, count(*) AS readings, count(DISTINCT carpark_id) AS sites,
             min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
             count(DISTINCT clock_hour) AS hours_seen,
             coalesce(date_diff('hour', min(clock_hour), max(clock_hour)) + 1 - hours_seen, 0)
             AS hours_missing
      FROM ({_READINGS_WITH_HOUR}) GROUP BY ROLLUP (source))"""

READING_GAPS = f"""
WITH timed AS ({_READINGS_WITH_HOUR}),
up AS (SELECT DISTINCT source, clock_hour FROM timed),
present AS (
    SELECT DISTINCT source, carpark_id, clock_hour
    FROM timed WHERE lot_type = 'C' AND carpark_id IS NOT NULL),
gaps AS (
    SELECT source, carpark_id, clock_hour + INTERVAL 1 HOUR AS gap_start,
           lead(clock_hour) OVER (PARTITION BY source, carpark_id ORDER BY clock_hour) AS gap_end
    FROM present QUALIFY gap_end > gap_start)
SELECT *, date_diff('hour', gap_start, gap_end) AS hours_missing,
       hours_missing - (SELECT count(*) FROM up
                        WHERE up.source = gaps.source
                          AND clock_hour >= gap_start AND clock_hour < gap_end) AS feed_down_hours
FROM gaps"""

FEED_AGREEMENT = f"""
WITH counts AS (
    FROM ({_READINGS_WITH_HOUR})
    WHERE lot_type = 'C' AND carpark_id IS NOT NULL AND available_lots BETWEEN 0 AND 5000
    QUALIFY row_number() OVER (PARTITION BY carpark_id, clock_hour, source
                               ORDER BY timestamp DESC, available_lots DESC) = 1),
pairs AS (
    SELECT carpark_id, lta.available_lots - hdb.available_lots AS difference
    FROM counts lta JOIN counts hdb USING (carpark_id, clock_hour)
    WHERE lta.source = 'lta' AND hdb.source = 'hdb')
SELECT carpark_id, count(*) AS hours_compared, count(*) FILTER (difference = 0) AS hours_equal,
       avg(difference) AS mean_difference, avg(abs(difference)) AS mean_abs_difference,
       max(abs(difference)) AS max_abs_difference
FROM pairs GROUP BY ALL"""

SENSOR_AGES = r"""
WITH aged AS (
    SELECT carpark_id,
           CASE WHEN regexp_full_match(update_datetime, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN try_strptime(update_datetime, '%Y-%m-%dT%H:%M:%S') END AS updated,
           date_diff('second', updated, date_trunc('second', timestamp)) AS age
    FROM availability WHERE source = 'hdb' AND carpark_id IS NOT NULL)
SELECT carpark_id, count(*) AS readings, count(*) - count(updated) AS undated,
       count(*) FILTER (age > 3600) AS stale, max(updated) AS last_update,
       max(age) AS max_age_seconds, avg(age) AS mean_age_seconds
FROM aged GROUP BY ALL"""

STUCK_COUNTS = f"""
SELECT carpark_id, available_lots, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(*) AS hours, min(age) = 1 AS ongoing
FROM (SELECT *, row_number() OVER (PARTITION BY carpark_id ORDER BY hour_start DESC) AS age,
             row_number() OVER (PARTITION BY carpark_id, available_lots ORDER BY hour_start DESC)
             AS age_among_equals
      FROM ({HOURLY_COUNTS}))
GROUP BY carpark_id, available_lots, age - age_among_equals HAVING count(*) >= 12"""

AREA_OCCUPANCY = f"""
SELECT area, (isodow(hour_start) - 1)::INT AS day_of_week, hour(hour_start)::INT AS hour,
       count(*) AS site_hours, count(DISTINCT carpark_id) AS sites,
       avg(available_lots) AS mean_available,
       1 - sum(available_lots) / sum(total_lots) AS occupancy,
       count(*) FILTER (available_lots = 0) AS full_hours
FROM ({HOURLY_COUNTS}) JOIN carparks USING (carpark_id)
WHERE area IS NOT NULL AND total_lots > 0 GROUP BY ALL"""
