"""DuckDB SQL reference queries for the recommendation jobs that do not require a model.

The nearest car park search is brute force, so these queries are only suitable for small tables.
"""

from lotwise.plans.features_sql import with_previous_day
from lotwise.plans.history_sql import HOURLY_COUNTS
from lotwise.plans.pricing_sql import exact_prices_sql, legacy_prices_sql
from lotwise.plans.sites_sql import great_circle_km_sql

GEOCODED_REQUESTS = """
SELECT request_id, requests.postal_code,
       CASE WHEN search_value IS NULL THEN 'not_found'
            WHEN hit.latitude + hit.longitude IS NULL THEN 'no_location' ELSE 'ok' END AS status,
       if(status = 'ok', hit.latitude, NULL) AS latitude,
       if(status = 'ok', hit.longitude, NULL) AS longitude
FROM requests
LEFT JOIN (FROM gazetteer
           QUALIFY row_number() OVER (PARTITION BY search_value ORDER BY hit_rank) = 1) hit
       ON search_value = requests.postal_code"""


def _five_nearest_sites_sql(distance_expr: str) -> str:
    return f"""
    WITH near AS (
        SELECT postal_code, carpark_id, address, total_lots, {distance_expr} AS distance,
               row_number() OVER (PARTITION BY postal_code ORDER BY distance, carpark_id)::INT
               AS position
        FROM (SELECT DISTINCT postal_code, latitude, longitude
              FROM ({GEOCODED_REQUESTS}) WHERE status = 'ok') goal, carparks site
        QUALIFY position <= 5)
    SELECT request_id, prediction_timestamp, near.*, walk.carpark_id IS NOT NULL AS route_stored,
           ceil(total_time / 60)::INT AS total_time_in_min,
           (total_distance + 5) // 10 / 100 AS total_distance_in_km
    FROM requests JOIN near USING (postal_code)
    LEFT JOIN (SELECT DISTINCT * FROM walk_routes) walk USING (postal_code, carpark_id)"""


_CANDIDATES = _five_nearest_sites_sql(great_circle_km_sql("goal", "site"))
_EUCLIDEAN_DISTANCE = "sqrt(pow(site.latitude - goal.latitude, 2) + pow(site.longitude - goal.longitude, 2))"

NEAREST_SITES = (
    f"SELECT request_id, carpark_id, position, distance FROM ({_CANDIDATES})"
)

NEARBY_SITES_WITH_WALK_ROUTES = f"""
SELECT request_id, carpark_id, position, address, total_lots, distance, total_time_in_min,
       total_distance_in_km
FROM ({_five_nearest_sites_sql(_EUCLIDEAN_DISTANCE)})"""

MISSING_WALK_ROUTES = f"""
SELECT postal_code, carpark_id, if(route_stored, 'no_route', 'absent') AS reason,
       count(*) AS request_count, distance
FROM ({_CANDIDATES}) WHERE total_time_in_min + total_distance_in_km IS NULL GROUP BY ALL"""


def _share(column: str) -> str:
    max_expr = f"max({column}) OVER (PARTITION BY request_id)"
    return f"if({max_expr} = 0, 0 * {column}::DOUBLE, {column}::DOUBLE / {max_expr}::DOUBLE)"


def _rank_candidates_sql(prices: str) -> str:
    return f"""
    WITH candidates AS MATERIALIZED (
        SELECT *, request_id || '/' || position AS stay_id, prediction_timestamp AS start_ts,
               coalesce(previous_day, 0) AS predicted_availability
        FROM ({with_previous_day(_CANDIDATES, "prediction_timestamp")})),
    shares AS (
        SELECT *, {_share("predicted_availability")} AS normalized_availability,
               {_share("total_distance_in_km")} AS normalized_walk,
               {_share("rate")} AS normalized_rate
        FROM candidates JOIN ({prices}) USING (stay_id))
    SELECT *, coalesce(1 - normalized_rate, 0) AS price_term,
           0.333333 * (normalized_availability + (1 - normalized_walk) + price_term)
           AS recommendation_score,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY round(recommendation_score, 12) DESC, position)::INT AS rank
    FROM shares"""


_RANKED_BY_LEGACY_PRICES = _rank_candidates_sql(
    f"SELECT stay_id, rate FROM ({legacy_prices_sql('FROM candidates')})"
)

RANKED_CANDIDATES = f"""
SELECT request_id, carpark_id, predicted_availability, total_distance_in_km, rate,
       normalized_availability, normalized_walk, normalized_rate, recommendation_score, rank
FROM ({_RANKED_BY_LEGACY_PRICES})"""

RANKED_BY_EXACT_PRICES = f"""
SELECT request_id, carpark_id, normalized_availability, normalized_walk, rate, rate_status,
       price_term, recommendation_score, rank
FROM ({_rank_candidates_sql(exact_prices_sql("FROM candidates"))})"""

HOURLY_DEMAND = f"""
SELECT carpark_id, date_trunc('hour', prediction_timestamp) AS hour_start, count(*) AS offered,
       count(*) FILTER (rank = 1) AS ranked_first, count(DISTINCT postal_code) AS destinations,
       predicted_availability, ranked_first > predicted_availability AS oversubscribed
FROM ({_RANKED_BY_LEGACY_PRICES}) WHERE prediction_timestamp IS NOT NULL
GROUP BY carpark_id, hour_start, predicted_availability"""

RANKING_OUTCOMES = f"""
WITH found AS MATERIALIZED (
    SELECT request_id, rank, position, hour(hour_start)::INT AS hour, available_lots AS lots
    FROM ({_RANKED_BY_LEGACY_PRICES}) JOIN ({HOURLY_COUNTS}) USING (carpark_id)
    WHERE hour_start = date_trunc('hour', prediction_timestamp))
SELECT hour, count(*) AS requests, count(*) FILTER (top.position = 1) AS first_is_nearest,
       count(*) FILTER (top.lots = 0) AS first_full,
       count(*) FILTER (closest.lots = 0) AS nearest_full,
       avg(top.lots) AS first_mean_lots, avg(closest.lots) AS nearest_mean_lots
FROM found top JOIN found closest USING (request_id, hour)
WHERE top.rank = 1 AND closest.position = 1 GROUP BY ALL"""

RESPONSES = f"""
SELECT located.*, coalesce(result, []) AS result
FROM ({GEOCODED_REQUESTS}) located
LEFT JOIN (SELECT request_id,
                  list(struct_pack(rank, carpark_id, address, total_time_in_min, rate,
                                   predicted_availability) ORDER BY rank) AS result
           FROM ({_RANKED_BY_LEGACY_PRICES}) GROUP BY ALL) USING (request_id)"""
