"""DuckDB reference SQL for the tariff and pricing jobs. Each stay is priced individually."""

from lotwise.plans.ingestion_sql import PUBLISHED_CHARGES, PUBLISHED_RATE_ENTRIES


def _parse_seconds_sql(expr: str) -> str:
    pattern = (
        r"'(0?[1-9]|1[0-2])' || if(system = 'ura', '\.', ':') || '[0-5]\d [AaPp][Mm]'"
    )
    parsed_time = f"try_strptime(upper(replace({expr}, '.', ':')), '%I:%M %p')::TIME"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN epoch({parsed_time})::INT END"


def _parse_money_sql(expr: str) -> str:
    amount = f"replace({expr}, '$', '')"
    is_valid = rf"regexp_full_match({amount}, '\d{{1,6}}(\.\d\d?)?')"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({amount} AS DECIMAL(12, 2)) END"


def _cents_to_decimal_sql(cents: str) -> str:
    return f"(floor(coalesce({cents}, 0) + 0.5 + 1e-7)::BIGINT * 0.01)::DECIMAL(12, 2)"


TARIFF_SLOTS = f"""
FROM (SELECT tariff_id, carpark_code, system AS source_sys, rate_day,
             {_parse_seconds_sql("time_start_standardized")} AS start_second,
             {_parse_seconds_sql("time_end_standardized")} AS end_second,
             {_parse_money_sql("rate_first")} AS rate, duration_minutes_first AS unit_minutes,
             open_ind, free_parking, night_parking
      FROM (SELECT *, first_value(source_sys) OVER (PARTITION BY carpark_code ORDER BY tariff_id)
                      AS system
            FROM tariffs WHERE vehicle_category IN ('Car', 'All')))
WHERE start_second IS NOT NULL AND end_second IS NOT NULL AND rate IS NOT NULL
  AND unit_minutes >= 0 AND (source_sys IS DISTINCT FROM 'ura' OR unit_minutes != 510)"""

_DAY_SLOTS = f"""
FROM (SELECT *, unnest(range(7))::INT AS day_of_week FROM ({TARIFF_SLOTS}))
WHERE CASE source_sys
        WHEN 'lta' THEN starts_with(rate_day, CASE day_of_week WHEN 5 THEN 'saturday'
                                              WHEN 6 THEN 'sunday' ELSE 'weekdays' END)
        WHEN 'ura' THEN rate_day = CASE day_of_week WHEN 5 THEN 'Saturday'
                                   WHEN 6 THEN 'Sunday' ELSE 'Weekday' END
        WHEN 'hdb' THEN rate_day IN ('All Days', if(day_of_week < 5, 'Weekday', 'Sunday')) END"""

WEEKLY_SLOT_SEGMENTS = f"""
WITH slots AS ({_DAY_SLOTS})
SELECT tariff_id, day_of_week, 1 AS piece, carpark_code, source_sys, start_second,
       if(start_second > end_second, 86399, end_second) AS end_second, rate, unit_minutes
FROM slots
UNION ALL
SELECT tariff_id, day_of_week, 2, carpark_code, source_sys, 0, end_second, rate, unit_minutes
FROM slots WHERE start_second > end_second"""

TARIFF_COVERAGE = f"""
WITH days AS (
    SELECT *, unnest(range(7))::INT AS day_of_week
    FROM (SELECT DISTINCT carpark_code FROM ({TARIFF_SLOTS}))),
marks AS (
    SELECT *, unnest(range(1440)) AS minute, 0 AS pieces FROM days
    UNION ALL
    SELECT carpark_code, day_of_week,
           unnest(range(start_second // 60, if(end_second = 86399, 1440, end_second // 60))), 1
    FROM ({WEEKLY_SLOT_SEGMENTS})),
minutes AS (SELECT carpark_code, day_of_week, minute, sum(pieces) AS depth FROM marks GROUP BY ALL),
runs AS (
    SELECT *, minute - max(if(depth > 0, minute, -1))
                       OVER (PARTITION BY carpark_code, day_of_week ORDER BY minute) AS gap_so_far
    FROM minutes)
SELECT carpark_code, day_of_week, (count(*) FILTER (depth = 0))::INT AS uncovered_minutes,
       (count(*) FILTER (depth > 1))::INT AS overlap_minutes,
       max(gap_so_far)::INT AS longest_gap_minutes
FROM runs GROUP BY ALL"""

TARIFFS_FROM_DOCUMENTS = f"""
WITH newest AS (
    SELECT code, {_parse_money_sql("charge")} AS rate FROM ({PUBLISHED_CHARGES})
    WHERE code IS NOT NULL AND rate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY code ORDER BY published DESC, file_name DESC, rate DESC) = 1)
SELECT row_number() OVER (ORDER BY code, day_class) AS tariff_id, code AS carpark_code,
       'ura' AS source_sys, 'Car' AS vehicle_category,
       ['Weekday', 'Saturday', 'Sunday'][day_class] AS rate_day, '$' || rate AS rate_first,
       30 AS duration_minutes_first, '12.00 AM' AS time_start_standardized,
       '11.59 PM' AS time_end_standardized, NULL::BOOLEAN AS open_ind,
       NULL::TEXT AS free_parking, NULL::TEXT AS night_parking
FROM (SELECT *, unnest([1, 2, 3]) AS day_class FROM newest)"""


def _parse_ura_tariffs_sql(relation: str) -> str:
    return f"""
    FROM (SELECT *, {_parse_seconds_sql("opens")} AS start_second, {_parse_seconds_sql("closes")} AS end_second,
                 {_parse_money_sql("rate_first")} AS rate
          FROM (SELECT *, 'ura' AS system FROM {relation}))
    WHERE start_second + end_second + rate IS NOT NULL AND unit_minutes >= 0
      AND carpark_code || vehicle_category || rate_day IS NOT NULL"""


_SLOT_KEY_COLUMNS = (
    "carpark_code, vehicle_category, rate_day, start_second, end_second, unit_minutes"
)

RATE_CHANGES = rf"""
WITH published AS (
    SELECT poll, entry ->> 'ppCode' AS carpark_code, entry ->> 'vehCat' AS vehicle_category,
           rate_day, entry ->> 'startTime' AS opens, entry ->> 'endTime' AS closes,
           entry ->> (prefix || 'Rate') AS rate_first,
           TRY_CAST(regexp_extract(entry ->> (prefix || 'Min'), '^(\d+) mins$', 1) AS INT)
               AS unit_minutes
    FROM ({PUBLISHED_RATE_ENTRIES}),
         (VALUES ('Weekday', 'weekday'), ('Saturday', 'satday'), ('Sunday', 'sunPH'))
             days(rate_day, prefix)),
new AS (
    SELECT {_SLOT_KEY_COLUMNS}, max(rate) AS new_rate
    FROM ({_parse_ura_tariffs_sql("published")} QUALIFY poll = max(poll) OVER (PARTITION BY carpark_code))
    GROUP BY ALL),
replaced AS (
    SELECT *, time_start_standardized AS opens, time_end_standardized AS closes,
           duration_minutes_first AS unit_minutes
    FROM tariffs WHERE source_sys = 'ura' AND carpark_code IN (SELECT carpark_code FROM new)),
old AS (SELECT {_SLOT_KEY_COLUMNS}, max(rate) AS old_rate FROM ({_parse_ura_tariffs_sql("replaced")}) GROUP BY ALL)
SELECT {_SLOT_KEY_COLUMNS}, old_rate, new_rate,
       CASE WHEN old_rate = new_rate THEN 'unchanged' WHEN old_rate != new_rate THEN 'repriced'
            WHEN new_rate IS NULL THEN 'withdrawn' ELSE 'added' END AS change
FROM old FULL JOIN new USING ({_SLOT_KEY_COLUMNS})"""


def _stay_and_slot_ctes(stays_query: str) -> str:
    return f"""
    terms AS (
        SELECT carpark_code AS carpark_id, source_sys,
               count(*) FILTER (NOT open_ind) > 0 AS closed
        FROM ({TARIFF_SLOTS}) GROUP BY ALL),
    timed AS (
        SELECT stay_id, carpark_id, source_sys, closed,
               time_bucket(INTERVAL 30 MINUTE, start_ts + INTERVAL 15 MINUTE) AS rounded_start,
               epoch(rounded_start::TIME)::INT AS s, (s + 3600) % 86400 AS e,
               if(e < s, 86400, 0) AS d
        FROM ({stays_query}) LEFT JOIN terms USING (carpark_id)),
    pairs AS (
        SELECT timed.*, tariff_id, start_second AS a, end_second AS b,
               (rate * 100)::BIGINT AS cents, unit_minutes AS unit, free_parking, night_parking
        FROM timed JOIN ({_DAY_SLOTS})
          ON carpark_code = carpark_id AND day_of_week = isodow(rounded_start) - 1)"""


def legacy_prices_sql(stays_query: str) -> str:
    """Return legacy pricing SQL for a query with ``stay_id``, ``carpark_id`` and ``start_ts``."""
    return f"""
    WITH {_stay_and_slot_ctes(stays_query)},
    lengths AS (
        SELECT *,
               CASE WHEN a <= b THEN if(s < b AND e > a, least(e, b) - greatest(s, a) + d, NULL)
                    WHEN s >= a THEN 86399 - s + d
                    WHEN e <= b THEN e + d END AS seconds,
               a <= b AND s >= a AND e <= b AS holds
        FROM pairs),
    lta AS (
        SELECT stay_id,
               sum(CASE WHEN seconds <= 0 OR unit = 0 THEN 0 WHEN unit = 9999 THEN cents
                        ELSE ceil(seconds / 60 / unit) * cents END) AS total
        FROM lengths WHERE source_sys = 'lta' AND seconds IS NOT NULL GROUP BY ALL),
    ura AS (
        SELECT stay_id,
               sum(CASE WHEN unit = 0 OR stops > 0 THEN 0 WHEN holds THEN cents * 60 / unit
                        WHEN seconds > 0 THEN ceil(seconds / 60 / unit) * cents
                        ELSE 0 END) AS total
        FROM (SELECT *, count(*) FILTER (holds AND unit > 0) OVER (
                            PARTITION BY stay_id ORDER BY a, b, tariff_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stops
              FROM lengths WHERE source_sys = 'ura')
        GROUP BY ALL),
    hdb_days AS (
        SELECT stay_id, first(night_parking ORDER BY a, b, tariff_id) AS night,
               first(free_parking ORDER BY a, b, tariff_id) AS free, min(a) AS opens,
               last(b ORDER BY a, b, tariff_id) AS closes, sum(overlap) AS covered,
               sum(if(unit = 0, 0, ceil(overlap / 60 / unit) * cents)) AS blocks
        FROM (SELECT *, greatest(0, least(e, piece[2]) - greatest(s, piece[1])) AS overlap
              FROM (SELECT *, unnest(if(a > b, [[a, 86399], [0, b]], [[a, b]])) AS piece
                    FROM pairs))
        GROUP BY ALL),
    hdb AS (
        SELECT stay_id,
               CASE WHEN closed THEN 'closed'
                    WHEN opens IS NULL THEN 'unknown'
                    WHEN night = 'NO' AND (s < opens OR e > closes) THEN 'night'
                    WHEN free = 'SUN & PH FR 1PM-10.30PM'
                     AND (s >= 46800 AND e <= 81000 OR s = 45000) THEN 'free'
                    WHEN covered < 3599 THEN 'uncovered' ELSE 'blocks' END AS rule,
               CASE rule WHEN 'blocks' THEN blocks
                         WHEN 'free' THEN if(s = 45000, 60, 0) END AS total
        FROM timed LEFT JOIN hdb_days USING (stay_id) WHERE source_sys = 'hdb')
    SELECT stay_id, carpark_id, rounded_start, source_sys,
           {_cents_to_decimal_sql("coalesce(total, 999900)")} AS rate, rule
    FROM timed LEFT JOIN (FROM lta UNION ALL BY NAME FROM ura UNION ALL BY NAME FROM hdb)
    USING (stay_id)"""


def exact_prices_sql(stays_query: str) -> str:
    """Return exact pricing SQL that evaluates all 60 minutes of each stay in ``stays_query``."""
    return f"""
    WITH {_stay_and_slot_ctes(stays_query)},
    days AS (
        SELECT stay_id,
               bool_or(source_sys = 'hdb' AND free_parking = 'SUN & PH FR 1PM-10.30PM'
                       AND (isodow(rounded_start) = 7
                            OR rounded_start::DATE IN ('2025-03-31', '2025-04-18'))) AS free_day
        FROM pairs GROUP BY ALL),
    minutes AS (
        FROM (SELECT *, s + 60 * unnest(range(60)) AS moment
              FROM (SELECT *, unnest([-86400, 0, 86400]) AS shift
                    FROM pairs JOIN days USING (stay_id)))
        WHERE moment >= shift + a AND moment < shift + b + if(a > b, 86400, 0)),
    occurrences AS (
        SELECT stay_id, source_sys, tariff_id, shift, cents, unit,
               sum(if(free_day AND moment >= 46800 AND moment < 81000, 0, 1)) AS billed
        FROM minutes GROUP BY ALL),
    bills AS (
        SELECT stay_id,
               sum(CASE WHEN unit = 0 THEN 0
                        WHEN source_sys = 'lta' AND unit = 9999 THEN cents
                        WHEN source_sys = 'ura' AND billed = 60 THEN cents * 60 / unit
                        ELSE ceil(billed / unit) * cents END) AS total
        FROM occurrences GROUP BY ALL),
    judged AS (
        SELECT stay_id, total,
               CASE WHEN days.stay_id IS NULL THEN 'unknown'
                    WHEN source_sys = 'hdb' AND closed THEN 'closed'
                    WHEN source_sys = 'hdb' AND coalesce(covered, 0) < 60 THEN 'uncovered'
                    WHEN source_sys = 'lta' AND covered IS NULL THEN 'uncovered'
                    ELSE 'ok' END AS rate_status
        FROM timed LEFT JOIN days USING (stay_id) LEFT JOIN bills USING (stay_id)
        LEFT JOIN (SELECT stay_id, count(DISTINCT moment) AS covered FROM minutes GROUP BY ALL)
        USING (stay_id))
    SELECT stay_id, if(rate_status = 'ok', {_cents_to_decimal_sql("total")}, NULL) AS rate, rate_status
    FROM judged"""


_LEGACY_PRICES_WITH_RULE = legacy_prices_sql("FROM stays")

LEGACY_PRICES = f"SELECT * EXCLUDE (rule) FROM ({_LEGACY_PRICES_WITH_RULE})"
LTA_PRICES = f"SELECT stay_id, carpark_id, rate FROM ({_LEGACY_PRICES_WITH_RULE}) WHERE source_sys = 'lta'"
URA_PRICES = f"SELECT stay_id, carpark_id, rate FROM ({_LEGACY_PRICES_WITH_RULE}) WHERE source_sys = 'ura'"
HDB_PRICES = f"SELECT stay_id, carpark_id, rate, rule FROM ({_LEGACY_PRICES_WITH_RULE}) WHERE source_sys = 'hdb'"
EXACT_PRICES = exact_prices_sql("FROM stays")

PRICE_DIFFERENCES = f"""
SELECT source_sys, hour(rounded_start)::INT AS hour, count(*) AS stay_count,
       count(*) FILTER (old IS NOT DISTINCT FROM new) AS same,
       count(*) FILTER (old > new) AS overcharged, count(*) FILTER (old < new) AS undercharged,
       count(old) - count(old - new) AS only_old, count(new) - count(old - new) AS only_new,
       coalesce(sum(old - new), 0)::DECIMAL(20, 2) AS net_difference
FROM (SELECT *, nullif(rate, 9999) AS old FROM ({_LEGACY_PRICES_WITH_RULE}))
JOIN (SELECT stay_id, rate AS new FROM ({EXACT_PRICES})) USING (stay_id)
WHERE rounded_start IS NOT NULL AND source_sys IN ('lta', 'ura', 'hdb') GROUP BY ALL"""

_WEEKLY_HALF_HOUR_STAYS = """
SELECT carpark_id || '/' || step AS stay_id, carpark_id,
       TIMESTAMP '2024-01-01' + to_minutes(30 * step) AS start_ts
FROM (SELECT carpark_id, unnest(range(336)) AS step FROM carparks)"""

WEEKLY_PRICES = f"""
SELECT carpark_id, (isodow(rounded_start) - 1)::INT AS day_of_week,
       list(rate ORDER BY rounded_start) AS rates, count(nullif(rate, 9999))::INT AS priced,
       min(rate) FILTER (rate != 9999) AS min_rate, max(rate) FILTER (rate != 9999) AS max_rate
FROM ({legacy_prices_sql(_WEEKLY_HALF_HOUR_STAYS)}) GROUP BY ALL"""
