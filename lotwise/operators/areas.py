"""GeoJSON parsing and point-in-polygon lookup for planning areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    bool_and,
    bool_or,
    ceil,
    col,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    posexplode,
    sequence,
    when,
)

from lotwise.functions.geo import has_finite_coordinates
from lotwise.functions.parsing import parse_json_object
from lotwise.operators.joins import lookup_join, spread
from lotwise.schemas import GEOMETRY
from lotwise.workspace import materialize

_POINT_COLUMNS = ["latitude", "longitude"]
_POLYGON_KEYS = ["area_order", "polygon_index"]
_EDGES_PER_BAND = 4
_MAX_CELLS_ACROSS = 32


def parse_area_polygons(areas_df: DataFrame) -> DataFrame:
    """Return one row per polygon, with its ``rings`` and the exterior ring's bounding box.

    Malformed JSON, geometry types other than Polygon and MultiPolygon, and polygons without rings
    are dropped.
    """
    geometry_type = col("shape.type")
    coordinates = col("shape.coordinates")
    multipolygon_json = when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", concat(lit("["), coordinates, lit("]"))
    )
    polygons = from_json(multipolygon_json, "array<array<array<array<double>>>>")
    longitudes, latitudes = (
        expr(f"transform(get(rings, 0), p -> get(p, {i}))") for i in (0, 1)
    )
    return (
        areas_df.withColumn("shape", parse_json_object(col("geojson"), GEOMETRY))
        .select(
            "area_order",
            "pln_area_n",
            posexplode(polygons).alias("polygon_index", "rings"),
        )
        .filter(array_size("rings") > 0)
        .select(
            *_POLYGON_KEYS,
            "pln_area_n",
            (array_size("rings") - 1).alias("holes"),
            array_size(flatten("rings")).alias("points"),
            array_min(longitudes).alias("min_longitude"),
            array_min(latitudes).alias("min_latitude"),
            array_max(longitudes).alias("max_longitude"),
            array_max(latitudes).alias("max_latitude"),
            "rings",
        )
    )


def assign_area(
    points_df: DataFrame, polygons_df: DataFrame, cell_degrees: float = 0.05
) -> DataFrame:
    """Add ``area_order`` and ``area`` for the first area that strictly contains each point.

    Each distinct point is tested only against polygons whose bounding box intersects its grid cell,
    and only against the edges in its latitude band. Containment uses ray casting: a point is inside
    a ring if an eastward ray crosses it an odd number of times. Points in holes, on edges or on
    vertices count as outside.
    """
    polygons_df = polygons_df.filter("min_latitude < max_latitude").withColumn(
        "bands", ceil(col("points") / _EDGES_PER_BAND)
    )
    distinct_points_df = spread(
        points_df.filter(has_finite_coordinates()).select(*_POINT_COLUMNS).distinct(),
        *_POINT_COLUMNS,
    )
    candidates_df = _join_on_bounding_box(distinct_points_df, polygons_df, cell_degrees)
    point_edges_df = lookup_join(
        candidates_df, _edges_by_band(polygons_df), [*_POLYGON_KEYS, "band"], "inner"
    )

    cross_product = expr("(x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1)")
    spans_latitude = expr("(y1 > latitude) != (y2 > latitude)")
    ray_crosses_edge = spans_latitude & ((cross_product > 0) == (col("y2") > col("y1")))
    is_on_edge = (cross_product == 0) & expr(
        "longitude BETWEEN least(x1, x2) AND greatest(x1, x2) "
        "AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)"
    )
    is_exterior_ring = col("ring") == 0
    first_area_df = (
        point_edges_df.groupBy(*_POINT_COLUMNS, *_POLYGON_KEYS, "pln_area_n", "ring")
        .agg(
            (count_if(ray_crosses_edge) % 2 == 1).alias("inside"),
            bool_or(is_on_edge).alias("touches"),
        )
        .filter("inside OR touches")
        .groupBy(*_POINT_COLUMNS, *_POLYGON_KEYS, "pln_area_n")
        .agg(bool_and(is_exterior_ring & ~col("touches")).alias("holds"))
        .filter("holds")
        .groupBy(*_POINT_COLUMNS)
        .agg(
            F.min("area_order").alias("area_order"),
            min_by("pln_area_n", "area_order").alias("area"),
        )
    )
    return lookup_join(points_df, first_area_df, _POINT_COLUMNS)


def _latitude_band(latitude: Column) -> Column:
    height = col("max_latitude") - col("min_latitude")
    band = floor((latitude - col("min_latitude")) / height * col("bands"))
    return greatest(lit(0), least(band, "bands"))


def _join_on_bounding_box(
    points_df: DataFrame, polygons_df: DataFrame, cell_degrees: float
) -> DataFrame:
    """Join points to the polygons whose bounding box contains them, using a multi-level grid index.

    A box wider than ``_MAX_CELLS_ACROSS`` cells (e.g. due to an outlier vertex) is indexed at a
    coarser level, each level scaling the cell size by that factor. Points are looked up at every
    level in use.
    """

    def clamp_degrees(col_name: str) -> Column:
        return least(greatest(col_name, lit(-360.0)), lit(360.0))

    def to_cell_index(col_name: str) -> Column:
        return floor(
            clamp_degrees(col_name) / (cell_degrees * F.pow(_MAX_CELLS_ACROSS, "grid"))
        )

    def explode_cells(axis: str) -> Column:
        return explode(
            sequence(to_cell_index(f"min_{axis}"), to_cell_index(f"max_{axis}"))
        )

    extent = greatest(
        *(
            clamp_degrees(f"max_{axis}") - clamp_degrees(f"min_{axis}")
            for axis in _POINT_COLUMNS
        )
    )
    grid_level = greatest(
        floor(log(float(_MAX_CELLS_ACROSS), extent / cell_degrees)), lit(0)
    )
    boxes_df = materialize(
        polygons_df.drop("rings").withColumn("grid", grid_level), "boxes"
    )
    grid_levels = [level for (level,) in boxes_df.select("grid").distinct().collect()]
    box_cells_df = boxes_df.withColumn("cell_x", explode_cells("longitude"))
    box_cells_df = box_cells_df.withColumn("cell_y", explode_cells("latitude"))
    point_cells_df = points_df.withColumn(
        "grid", explode(lit(grid_levels).cast("array<bigint>"))
    )
    point_cells_df = point_cells_df.withColumns(
        {"cell_x": to_cell_index("longitude"), "cell_y": to_cell_index("latitude")}
    )
    return (
        lookup_join(point_cells_df, box_cells_df, ["grid", "cell_x", "cell_y"], "inner")
        .filter("latitude BETWEEN min_latitude AND max_latitude")
        .filter("longitude BETWEEN min_longitude AND max_longitude")
        .select(
            *_POINT_COLUMNS,
            *_POLYGON_KEYS,
            "pln_area_n",
            _latitude_band(col("latitude")).alias("band"),
        )
    )


def _edges_by_band(polygons_df: DataFrame) -> DataFrame:
    edges = expr("""transform(corners, (corner, i) -> named_struct(
               'x1', get(corner, 0),
               'y1', get(corner, 1),
               'x2', get(corners[(i + 1) % size(corners)], 0),
               'y2', get(corners[(i + 1) % size(corners)], 1)))""")
    bands = sequence(
        _latitude_band(least("y1", "y2")), _latitude_band(greatest("y1", "y2"))
    )
    passthrough_cols = [*_POLYGON_KEYS, "min_latitude", "max_latitude", "bands"]
    return (
        polygons_df.select(
            *passthrough_cols, posexplode("rings").alias("ring", "corners")
        )
        .select(*passthrough_cols, "ring", inline(edges))
        .select(
            *_POLYGON_KEYS, explode(bands).alias("band"), "ring", "x1", "y1", "x2", "y2"
        )
    )
