"""DuckDB reference SQL for the history jobs."""

from lotwise.plans.ingestion_sql import (
    EMPTY_TEXT_AS_NULL,
    FACT_COLUMNS_SQL,
    POLL_READINGS,
)

NOT_MIRRORED_FILTER = "NOT (agency IS NOT DISTINCT FROM 'HDB' AND source = 'lta')"

HOURLY_COUNTS = f"""
SELECT carpark_id, date_trunc('hour', timestamp) AS hour_start, timestamp AS last_timestamp,
       available_lots
FROM availability
WHERE carpark_id IS NOT NULL AND lot_type = 'C' AND available_lots BETWEEN 0 AND 5000
  AND {NOT_MIRRORED_FILTER}
QUALIFY row_number() OVER (
    PARTITION BY carpark_id, hour_start ORDER BY timestamp DESC, available_lots DESC) = 1"""

SINGLE_SITE_HISTORY = """
SELECT *, rank() OVER (ORDER BY timestamp DESC) AS position
FROM availability WHERE carpark_id = '701' ORDER BY timestamp DESC"""

LATEST_READINGS = f"""
SELECT row_number() OVER (ORDER BY timestamp DESC, {FACT_COLUMNS_SQL})::INT AS position, *
FROM availability
WHERE carpark_id IN ('V3002', 'QVA2') AND timestamp < TIMESTAMP '2025-04-14 00:00:00'
QUALIFY position <= 10"""

EXPORTED_HISTORY = f"SELECT * REPLACE ({EMPTY_TEXT_AS_NULL}) FROM availability"

EXPORT_SUMMARY = f"""
SELECT source, timestamp::DATE AS reading_date, count(*) AS readings,
       count(DISTINCT carpark_id) AS sites, count(development) AS named,
       sum(available_lots)::BIGINT AS available_sum, sum(total_lots)::BIGINT AS total_sum
FROM ({EXPORTED_HISTORY}) GROUP BY ALL"""

COMPACTION_COUNTS = """
SELECT source, timestamp::DATE AS reading_date, sum(copies)::BIGINT AS rows_in,
       count(*) AS rows_out, sum(available_lots)::BIGINT AS available_sum
FROM (SELECT *, count(*) AS copies FROM availability GROUP BY ALL) GROUP BY ALL"""

APPEND_COUNTS = f"""
WITH fates AS (
    SELECT source, timestamp, 'stored' AS fate FROM availability
    UNION ALL
    SELECT source, timestamp,
           if(EXISTS (FROM availability old
                      WHERE old.source = new.source AND old.timestamp = new.timestamp),
              'skipped', 'added')
    FROM ({POLL_READINGS}) new)
SELECT source, timestamp::DATE AS reading_date,
       count(*) FILTER (fate = 'stored') AS rows_before,
       count(*) FILTER (fate = 'added') AS rows_added,
       count(*) FILTER (fate = 'skipped') AS rows_skipped,
       count(*) FILTER (fate != 'skipped') AS rows_after
FROM fates GROUP BY ALL"""

_DEDUP_CLAUSE = """
WHERE carpark_id IS NOT NULL AND lot_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, carpark_id, lot_type, timestamp
                           ORDER BY available_lots DESC, total_lots DESC) = 1"""

MERGED_HISTORY = f"""
WITH old AS (FROM availability {_DEDUP_CLAUSE}), new AS (FROM ({POLL_READINGS}) {_DEDUP_CLAUSE})
SELECT source, carpark_id, lot_type, timestamp,
       if(new.source IS NULL, old.available_lots, new.available_lots) AS available_lots,
       if(new.source IS NULL, old.total_lots, new.total_lots) AS total_lots,
       CASE WHEN old.source IS NULL THEN 'inserted'
            WHEN new.source IS NULL THEN 'kept'
            WHEN old.available_lots IS DISTINCT FROM new.available_lots
              OR old.total_lots IS DISTINCT FROM new.total_lots THEN 'updated'
            ELSE 'unchanged' END AS change
FROM old FULL JOIN new USING (source, carpark_id, lot_type, timestamp)"""
