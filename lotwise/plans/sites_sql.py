"""DuckDB SQL reference queries for the site jobs."""

from lotwise.plans.ingestion_sql import parse_decimal_sql

# Krueger's Transverse Mercator series for WGS84, with published coefficients.
_RADIUS = "6367449.145823415e0"
_ECCENTRICITY = "0.08181919084262149e0"
_ALPHA = (
    "8.377318206244698e-4",
    "7.608527773572309e-7",
    "1.197645503329453e-9",
    "2.42917e-12",
)
_BETA = (
    "8.377321640579486e-4",
    "5.905870152220203e-8",
    "1.673482665283997e-10",
    "2.16480e-13",
)
_DELTA = ("3.356551485597e-3", "6.571873263072e-6", "1.764656426e-8", "5.3845e-11")


def _series_sql(coefficients: tuple[str, ...], term: str) -> str:
    return " + ".join(
        f"{c} * {term.format(k=2 * j)}" for j, c in enumerate(coefficients, 1)
    )


def _conformal_latitude_sql(latitude: str) -> str:
    sine = f"sin(radians({latitude}))"
    return (
        f"atan(sinh(atanh({sine}) - {_ECCENTRICITY} * atanh({_ECCENTRICITY} * {sine})))"
    )


_CENTRAL_MERIDIAN = "(103 + 50 / 60)"
_ORIGIN_CONFORMAL_LATITUDE = _conformal_latitude_sql("1 + 22 / 60")
_EQUATOR_NORTHING = f"(38744.572 - {_RADIUS} * ({_ORIGIN_CONFORMAL_LATITUDE} + {_series_sql(_ALPHA, f'sin({{k}} * {_ORIGIN_CONFORMAL_LATITUDE})')}))"
_EASTING_TERM = "cos({k} * xi) * sinh({k} * eta)"
_NORTHING_TERM = "sin({k} * xi) * cosh({k} * eta)"


def _with_grid_coordinates(points_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (chi, turn, xi, eta),
           28001.642 + {_RADIUS} * (eta + {_series_sql(_ALPHA, _EASTING_TERM)}) AS grid_x,
           {_EQUATOR_NORTHING} + {_RADIUS} * (xi + {_series_sql(_ALPHA, _NORTHING_TERM)}) AS grid_y
    FROM (SELECT *, CASE WHEN abs(latitude) <= 90 THEN {_conformal_latitude_sql("latitude")} END AS chi,
                 CASE WHEN isfinite(longitude) THEN radians(longitude - {_CENTRAL_MERIDIAN}) END AS turn,
                 atan2(tan(chi), cos(turn)) AS xi, atanh(sin(turn) * cos(chi)) AS eta
          FROM ({points_sql}))"""


def _with_lat_lon(points_sql: str, x: str, y: str) -> str:
    return f"""
    SELECT * EXCLUDE (xi, eta, north, east, chi),
           degrees(chi + {_series_sql(_DELTA, "sin({k} * chi)")}) AS grid_latitude,
           {_CENTRAL_MERIDIAN} + degrees(atan2(sinh(east), cos(north))) AS grid_longitude
    FROM (SELECT *, xi - ({_series_sql(_BETA, _NORTHING_TERM)}) AS north,
                 eta - ({_series_sql(_BETA, _EASTING_TERM)}) AS east,
                 asin(sin(north) / cosh(east)) AS chi
          FROM (SELECT *, ({y} - {_EQUATOR_NORTHING}) / {_RADIUS} AS xi, ({x} - 28001.642) / {_RADIUS} AS eta
                FROM ({points_sql})))"""


def great_circle_km_sql(a: str, b: str) -> str:
    """Build SQL for the great-circle distance in km between the points of two table aliases."""
    return f"""2 * 6371.0088 * asin(sqrt(
        pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
          * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))"""


SITE_CAPACITIES = """
SELECT * EXCLUDE (reported), if(reported = 0, max_available, reported) AS total_lots,
       reported = 0 AS imputed
FROM (SELECT carpark_id, development, location,
             if(agency IS NULL AND source = 'hdb', 'HDB', agency) AS agency, source,
             max(coalesce(available_lots, 0)) AS max_available,
             max(coalesce(total_lots, 0)) AS reported
      FROM availability WHERE lot_type = 'C' AND carpark_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5)"""

CAPACITY_FINDINGS = f"""
SELECT carpark_id, source, if(c.total_lots = 0, 'zero', 'over_limit') AS finding,
       count(*) AS variants, max(c.total_lots) AS total_lots, o.total_lots AS override_lots
FROM ({SITE_CAPACITIES}) c LEFT JOIN site_overrides o USING (carpark_id)
WHERE c.total_lots = 0 OR c.total_lots > 5000 GROUP BY ALL"""

DUPLICATE_REGISTRY_IDS = """
SELECT 'hdb' AS registry, car_park_no AS carpark_id, count(*) AS occurrences,
       count(DISTINCT (address, x_coord, y_coord)) AS variants
FROM hdb_registry GROUP BY car_park_no HAVING count(*) > 1
UNION ALL
SELECT 'lta', carpark_id, count(*), count(DISTINCT (name, latitude, longitude))
FROM lta_registry GROUP BY carpark_id HAVING count(*) > 1"""

COMBINED_REGISTRIES = f"""
SELECT car_park_no AS carpark_id, address AS name, grid_latitude AS latitude,
       grid_longitude AS longitude, 'hdb' AS registry
FROM ({_with_lat_lon("FROM hdb_registry", "x_coord", "y_coord")})
UNION ALL
SELECT carpark_id, name, latitude, longitude, 'lta' FROM lta_registry"""

MERGED_SITES = f"""
WITH best AS (
    SELECT *, string_split(location, ' ') AS pieces FROM ({SITE_CAPACITIES})
    QUALIFY row_number() OVER (
        PARTITION BY carpark_id
        ORDER BY if(agency = 'HDB' AND source = 'hdb', 0, 1), total_lots DESC,
                 development, location, agency, source) = 1),
entry AS (
    FROM hdb_registry
    QUALIFY row_number() OVER (PARTITION BY car_park_no ORDER BY address, x_coord, y_coord) = 1)
SELECT carpark_id, coalesce(fix.address, development, entry.address) AS address,
       {parse_decimal_sql("pieces[1]")} AS latitude, {parse_decimal_sql("pieces[2]")} AS longitude,
       x_coord AS x_coordinate, y_coord AS y_coordinate,
       coalesce(fix.total_lots, best.total_lots) AS total_lots, agency, source AS dataset
FROM best LEFT JOIN site_overrides fix USING (carpark_id)
LEFT JOIN entry ON car_park_no = carpark_id"""

_GAZETTEER_POINTS = (
    "SELECT DISTINCT search_value, hit_rank, latitude, longitude FROM gazetteer"
)

GRID_POINTS = f"""
SELECT * RENAME (grid_x AS x_coordinate, grid_y AS y_coordinate)
FROM ({_with_grid_coordinates(_GAZETTEER_POINTS)})"""

_POLYGONS = """
WITH shapes AS (
    SELECT area_order, pln_area_n, if(json_valid(geojson), geojson, 'null')::JSON AS shape,
           CASE shape ->> 'type'
             WHEN 'Polygon' THEN [TRY_CAST(shape -> 'coordinates' AS DOUBLE[][][])]
             WHEN 'MultiPolygon' THEN TRY_CAST(shape -> 'coordinates' AS DOUBLE[][][][])
           END AS members
    FROM planning_areas)
FROM (SELECT area_order, (generate_subscripts(members, 1) - 1)::INT AS polygon_index, pln_area_n,
             unnest(members) AS rings
      FROM shapes)
WHERE len(rings) > 0"""

AREA_POLYGONS = f"""
SELECT area_order, polygon_index, pln_area_n, (len(rings) - 1)::INT AS holes,
       len(flatten(rings))::INT AS points,
       list_min([p[1] FOR p IN rings[1]]) AS min_longitude,
       list_min([p[2] FOR p IN rings[1]]) AS min_latitude,
       list_max([p[1] FOR p IN rings[1]]) AS max_longitude,
       list_max([p[2] FOR p IN rings[1]]) AS max_latitude
FROM ({_POLYGONS})"""


def _with_planning_area(points_sql: str) -> str:
    return f"""
    WITH points AS ({points_sql}),
    rings AS (
        SELECT area_order, polygon_index, generate_subscripts(rings, 1) AS ring,
               unnest(rings) AS corners
        FROM ({_POLYGONS})),
    edges AS (
        SELECT area_order, polygon_index, ring, a[1] AS ax, a[2] AS ay, b[1] AS bx, b[2] AS by_
        FROM (SELECT * EXCLUDE (corners), unnest(corners) AS a,
                     unnest(corners[2:] || corners[:1]) AS b FROM rings)),
    rings_met AS (
        SELECT x, y, area_order, polygon_index, ring,
               count(*) FILTER ((ay > y) != (by_ > y)
                                AND x < ax + (y - ay) / (by_ - ay) * (bx - ax)) % 2 = 1 AS inside,
               bool_or((bx - ax) * (y - ay) = (by_ - ay) * (x - ax)
                       AND x BETWEEN least(ax, bx) AND greatest(ax, bx)) AS on_edge
        FROM (SELECT DISTINCT longitude AS x, latitude AS y FROM points)
        JOIN edges ON y BETWEEN least(ay, by_) AND greatest(ay, by_) GROUP BY 1, 2, 3, 4, 5),
    holders AS (
        SELECT x, y, area_order FROM rings_met GROUP BY x, y, area_order, polygon_index
        HAVING bool_or(ring = 1 AND inside AND NOT on_edge)
           AND NOT bool_or(ring > 1 AND (inside OR on_edge)))
    SELECT points.*, area_order, pln_area_n AS area
    FROM points
    LEFT JOIN (SELECT x, y, min(area_order) AS area_order FROM holders GROUP BY ALL)
           ON x = longitude AND y = latitude
    LEFT JOIN planning_areas USING (area_order)"""


POINT_AREAS = f"""
SELECT search_value, hit_rank, area_order, area FROM ({_with_planning_area(_GAZETTEER_POINTS)})"""

_SITES_ON_GRID = f"""
SELECT * REPLACE (coalesce(x_coordinate, grid_x) AS x_coordinate,
                  coalesce(y_coordinate, grid_y) AS y_coordinate)
FROM ({_with_grid_coordinates(MERGED_SITES)})"""

_COMPLETE_SITES = f"""
FROM (SELECT * REPLACE (coalesce(latitude, grid_latitude) AS latitude,
                        coalesce(longitude, grid_longitude) AS longitude)
      FROM ({_with_lat_lon(_SITES_ON_GRID, "x_coordinate", "y_coordinate")}))
WHERE address IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"""

SITE_MASTER = f"""
SELECT carpark_id, area, address,
       (SELECT arg_min(postal_code, hit_rank) FROM gazetteer
        WHERE search_value = address AND postal_code != ''
          AND upper(trim(postal_code)) != 'NIL') AS postal_code,
       latitude, longitude, x_coordinate, y_coordinate, total_lots, agency, dataset,
       '21/04/2025 06:00:00' AS update_datetime
FROM ({_with_planning_area(_COMPLETE_SITES)})"""

SITE_CHANGES = f"""
SELECT carpark_id,
       CASE WHEN old.carpark_id IS NULL THEN 'added'
            WHEN new.carpark_id IS NULL THEN 'removed' ELSE 'both' END AS presence,
       old.total_lots AS old_lots, new.total_lots AS new_lots,
       if(presence = 'both', old.agency IS DISTINCT FROM new.agency, NULL) AS agency_changed,
       {great_circle_km_sql("old", "new")} > 0.1 AS moved
FROM carparks old FULL JOIN ({_COMPLETE_SITES}) new USING (carpark_id)"""

SITE_ATTRIBUTE_HISTORY = """
WITH days AS (
    SELECT carpark_id, source, timestamp::DATE AS day, development, location, total_lots
    FROM availability WHERE lot_type = 'C' AND carpark_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
    QUALIFY row_number() OVER (
        PARTITION BY carpark_id, source, day
        ORDER BY count(*) DESC, max(timestamp) DESC, development, location, total_lots) = 1),
periods AS (
    SELECT *, row_number() OVER (PARTITION BY carpark_id, source ORDER BY day)
              - row_number() OVER (
                  PARTITION BY carpark_id, source, development, location, total_lots ORDER BY day)
              AS period
    FROM days)
SELECT carpark_id, source, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY carpark_id, source ORDER BY min(day)) AS valid_until,
       development, location, total_lots
FROM periods GROUP BY carpark_id, source, development, location, total_lots, period"""

SITE_COVERAGE = """
WITH listing AS (SELECT carpark_id, area IS NOT NULL AS in_area FROM carparks),
history AS (
    SELECT carpark_id, count(*) FILTER (lot_type = 'C') AS readings,
           max(timestamp) FILTER (lot_type = 'C') AS last_reading
    FROM availability GROUP BY ALL),
sheet AS (
    SELECT carpark_code AS carpark_id,
           count(*) FILTER (vehicle_category IN ('Car', 'All')) AS rates
    FROM tariffs GROUP BY ALL),
demand AS (SELECT carpark_id, count(*) AS asked FROM stays GROUP BY ALL)
SELECT carpark_id, in_area IS NOT NULL AS listed, coalesce(in_area, false) AS has_area,
       coalesce(readings, 0) AS car_readings, last_reading, coalesce(rates, 0) AS car_tariffs,
       coalesce(asked, 0) AS stay_count
FROM listing FULL JOIN history USING (carpark_id) FULL JOIN sheet USING (carpark_id)
FULL JOIN demand USING (carpark_id)
WHERE carpark_id IS NOT NULL"""
