"""DuckDB reference SQL for the ingestion jobs."""

from lotwise.schemas import FACT_COLUMNS

FACT_COLUMNS_SQL = ", ".join(FACT_COLUMNS)

# Mimic a CSV round trip, which converts empty strings in the readings to null.
EMPTY_TEXT_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in FACT_COLUMNS
    if name not in ("available_lots", "timestamp", "total_lots")
)


def parse_decimal_sql(expr: str) -> str:
    """Return SQL that parses the decimal string ``expr`` as a double, or null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def _parse_int_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN TRY_CAST({expr} AS INT) END"


_FILE_NAME_TIMESTAMP = r"""try_strptime(
    regexp_extract(file_name, '^[^_]+_[^_]+_(\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)_', 1),
    '%Y-%m-%d_%H-%M-%S')"""

_DOCUMENTS = """
SELECT *,
       delivery_id < max(delivery_id) OVER (PARTITION BY file_name) AS superseded,
       CASE WHEN json_valid(payload) THEN payload ELSE 'null' END::JSON AS doc
FROM feed_snapshots"""

_SUCCESSFUL_DOCUMENTS = (
    f"FROM ({_DOCUMENTS}) WHERE NOT superseded AND (doc ->> 'Error') IS NULL"
)

_HDB_ITEMS = rf"""
SELECT delivery_id, file_name, item,
       CASE WHEN regexp_full_match(item ->> 'timestamp', '[\d-]{{10}}T[\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(TRY_CAST(item ->> 'timestamp' AS TIMESTAMPTZ)))
                 + INTERVAL 8 HOUR END AS timestamp
FROM (SELECT *, unnest(doc -> '$.items[*]') AS item FROM ({_SUCCESSFUL_DOCUMENTS}) WHERE feed = 'hdb')"""

ARCHIVE_LISTING = f"""
SELECT file_name, feed, {_FILE_NAME_TIMESTAMP} AS snapshot_time,
       coalesce(snapshot_time, landed_at)::DATE AS snapshot_date,
       strlen(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM ({_DOCUMENTS}) WHERE NOT superseded"""

HDB_READINGS = f"""
WITH sites AS (
    SELECT file_name, timestamp, unnest(item -> '$.carpark_data[*]') AS site
    FROM ({_HDB_ITEMS}) WHERE timestamp IS NOT NULL),
lots AS (SELECT *, unnest(site -> '$.carpark_info[*]') AS info FROM sites)
SELECT site ->> 'carpark_number' AS carpark_id,
       NULL::TEXT AS area, NULL::TEXT AS development, NULL::TEXT AS location,
       {_parse_int_sql("(info ->> 'lots_available')")} AS available_lots,
       info ->> 'lot_type' AS lot_type, NULL::TEXT AS agency, timestamp, 'hdb' AS source,
       site ->> 'update_datetime' AS update_datetime,
       {_parse_int_sql("(info ->> 'total_lots')")} AS total_lots, file_name
FROM lots"""

LTA_READINGS = f"""
WITH entries AS (
    SELECT file_name, {_FILE_NAME_TIMESTAMP} AS timestamp, unnest(doc -> '$.value[*]') AS entry
    FROM ({_SUCCESSFUL_DOCUMENTS}) WHERE feed = 'lta')
SELECT entry ->> 'CarParkID' AS carpark_id, entry ->> 'Area' AS area,
       entry ->> 'Development' AS development, entry ->> 'Location' AS location,
       {_parse_int_sql("(entry ->> 'AvailableLots')")} AS available_lots,
       entry ->> 'LotType' AS lot_type, entry ->> 'Agency' AS agency, timestamp, 'lta' AS source,
       NULL::TEXT AS update_datetime, NULL::INT AS total_lots, file_name
FROM entries WHERE timestamp IS NOT NULL"""

POLL_READINGS = f"FROM ({HDB_READINGS}) UNION ALL FROM ({LTA_READINGS})"

DATED_POLL_READINGS = (
    f"SELECT {FACT_COLUMNS_SQL}, timestamp::DATE AS reading_date FROM ({POLL_READINGS})"
)

LTA_READINGS_WITHOUT_COMMAS = f"""
SELECT * REPLACE (replace(development, ',', ' ') AS development)
FROM (SELECT * EXCLUDE (file_name) REPLACE ({EMPTY_TEXT_AS_NULL}) FROM ({LTA_READINGS}))"""

DOCUMENT_VALIDATION_RESULTS = f"""
WITH items AS (
    SELECT delivery_id, sum(len(item -> '$.carpark_data[*]')) AS hdb_records,
           count(timestamp) > 0 AS hdb_timed
    FROM ({_HDB_ITEMS}) GROUP BY ALL),
measured AS (
    SELECT *, coalesce(if(feed = 'hdb', hdb_records, len(doc -> '$.value[*]')), 0) AS found,
           if(feed = 'hdb', hdb_timed, {_FILE_NAME_TIMESTAMP} IS NOT NULL) AS timed
    FROM ({_DOCUMENTS}) LEFT JOIN items USING (delivery_id) WHERE feed IN ('hdb', 'lta'))
SELECT delivery_id, feed, file_name,
       CASE WHEN superseded THEN 'superseded'
            WHEN json_type(doc) != 'OBJECT' THEN 'malformed'
            WHEN (doc ->> 'Error') IS NOT NULL THEN 'failed_poll'
            WHEN found = 0 THEN 'empty'
            WHEN NOT timed THEN 'no_time'
            ELSE 'ok' END AS status,
       if(status IN ('ok', 'no_time'), found, 0)::BIGINT AS records
FROM measured"""

REGISTRY_RECORDS = f"""
SELECT nullif(entry ->> 'car_park_no', '') AS car_park_no,
       nullif(entry ->> 'address', '') AS address,
       {parse_decimal_sql("(entry ->> 'x_coord')")} AS x_coord,
       {parse_decimal_sql("(entry ->> 'y_coord')")} AS y_coord
FROM (SELECT unnest(doc -> '$.result.records[*]') AS entry
      FROM ({_DOCUMENTS}) WHERE feed = 'registry' AND NOT superseded)"""

PUBLISHED_RATE_ENTRIES = f"""
SELECT {_FILE_NAME_TIMESTAMP} AS poll, unnest(doc -> '$.Result[*]') AS entry
FROM ({_SUCCESSFUL_DOCUMENTS.replace("feed_snapshots", "rate_documents")}) WHERE (doc ->> 'Status') = 'Success'
"""

POLL_FOLDER_GROWTH = f"""
WITH feed_snapshots AS (
    SELECT delivered.* REPLACE (file_name || '@' || load_date AS file_name)
    FROM main.feed_snapshots delivered
    JOIN (SELECT DISTINCT landed_at::DATE AS load_date FROM main.feed_snapshots)
      ON landed_at::DATE <= load_date)
SELECT right(file_name, 10)::DATE AS load_date, source, timestamp::DATE AS reading_date,
       count(*) AS readings, count(DISTINCT nullif(carpark_id, '')) AS sites,
       sum(available_lots)::BIGINT AS available_sum
FROM ({POLL_READINGS}) GROUP BY ALL"""

PUBLISHED_CHARGES = f"""
SELECT file_name, published, entry ->> 'code' AS code, entry ->> 'charge' AS charge
FROM (SELECT file_name, coalesce({_FILE_NAME_TIMESTAMP}, landed_at) AS published,
             unnest(doc -> '$.Result[*]') AS entry
      FROM ({_SUCCESSFUL_DOCUMENTS}) WHERE feed = 'ura')"""
