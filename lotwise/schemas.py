"""Explicit schemas for the input tables and feed documents. Schema inference is never used.

IDs and postal codes are strings, as numeric parsing would corrupt ``0708`` or ``14E2``.
Timestamps are local wall-clock times without a time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array(**fields: DataType) -> ArrayType:
    return ArrayType(_struct(**fields))


AVAILABILITY = _struct(
    carpark_id=_STRING,
    area=_STRING,
    development=_STRING,
    location=_STRING,
    available_lots=_INT,
    lot_type=_STRING,
    agency=_STRING,
    timestamp=_TIMESTAMP_NTZ,
    source=_STRING,
    update_datetime=_STRING,
    total_lots=_INT,
)
FACT_COLUMNS = tuple(AVAILABILITY.names)

FEED_SNAPSHOTS = _struct(
    delivery_id=_LONG,
    feed=_STRING,
    file_name=_STRING,
    landed_at=_TIMESTAMP_NTZ,
    payload=_STRING,
)
HDB_REGISTRY = _struct(
    car_park_no=_STRING, address=_STRING, x_coord=_DOUBLE, y_coord=_DOUBLE
)
LTA_REGISTRY = _struct(
    carpark_id=_STRING,
    name=_STRING,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    available_lots=_INT,
    lot_type=_STRING,
    agency=_STRING,
    timestamp=_TIMESTAMP_NTZ,
    source=_STRING,
    update_datetime=_STRING,
    total_lots=_INT,
)
CARPARKS = _struct(
    carpark_id=_STRING,
    area=_STRING,
    address=_STRING,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    total_lots=_INT,
    agency=_STRING,
    dataset=_STRING,
)
SITE_OVERRIDES = _struct(carpark_id=_STRING, total_lots=_INT, address=_STRING)
PLANNING_AREAS = _struct(area_order=_LONG, pln_area_n=_STRING, geojson=_STRING)
GAZETTEER = _struct(
    search_value=_STRING,
    hit_rank=_INT,
    postal_code=_STRING,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
)
WALK_ROUTES = _struct(
    postal_code=_STRING, carpark_id=_STRING, total_time=_INT, total_distance=_INT
)
TARIFFS = _struct(
    tariff_id=_LONG,
    carpark_code=_STRING,
    source_sys=_STRING,
    vehicle_category=_STRING,
    rate_day=_STRING,
    rate_first=_STRING,
    duration_minutes_first=_INT,
    time_start_standardized=_STRING,
    time_end_standardized=_STRING,
    open_ind=BooleanType(),
    free_parking=_STRING,
    night_parking=_STRING,
)
REQUESTS = _struct(
    request_id=_LONG, postal_code=_STRING, prediction_timestamp=_TIMESTAMP_NTZ
)
STAYS = _struct(stay_id=_LONG, carpark_id=_STRING, start_ts=_TIMESTAMP_NTZ)
RATE_DOCUMENTS = _struct(
    delivery_id=_LONG, file_name=_STRING, landed_at=_TIMESTAMP_NTZ, payload=_STRING
)
PUBLIC_HOLIDAYS = _struct(
    holiday_id=_LONG, holiday_date=DateType(), holiday_name=_STRING
)

TABLES = {
    "availability": AVAILABILITY,
    "feed_snapshots": FEED_SNAPSHOTS,
    "hdb_registry": HDB_REGISTRY,
    "lta_registry": LTA_REGISTRY,
    "carparks": CARPARKS,
    "site_overrides": SITE_OVERRIDES,
    "planning_areas": PLANNING_AREAS,
    "gazetteer": GAZETTEER,
    "walk_routes": WALK_ROUTES,
    "tariffs": TARIFFS,
    "requests": REQUESTS,
    "stays": STAYS,
    "rate_documents": RATE_DOCUMENTS,
    "public_holidays": PUBLIC_HOLIDAYS,
}

# The feeds quote numbers inconsistently, so every leaf field is read as a string and cast later.
# HDB polls populate ``items``, LTA polls populate ``value``, and failed polls populate ``Error``.
POLL_DOCUMENT = _struct(
    Error=_STRING,
    items=_struct_array(
        timestamp=_STRING,
        carpark_data=_struct_array(
            carpark_number=_STRING,
            update_datetime=_STRING,
            carpark_info=_struct_array(
                total_lots=_STRING, lot_type=_STRING, lots_available=_STRING
            ),
        ),
    ),
    value=_struct_array(
        CarParkID=_STRING,
        Area=_STRING,
        Development=_STRING,
        Location=_STRING,
        AvailableLots=_STRING,
        LotType=_STRING,
        Agency=_STRING,
    ),
)
REGISTRY_DOCUMENT = _struct(
    result=_struct(
        records=_struct_array(
            car_park_no=_STRING, address=_STRING, x_coord=_STRING, y_coord=_STRING
        )
    )
)
RATE_DOCUMENT = _struct(
    Error=_STRING, Result=_struct_array(code=_STRING, charge=_STRING)
)
DETAILED_RATE_DOCUMENT = _struct(
    Error=_STRING,
    Status=_STRING,
    Result=_struct_array(
        ppCode=_STRING,
        vehCat=_STRING,
        startTime=_STRING,
        endTime=_STRING,
        weekdayRate=_STRING,
        weekdayMin=_STRING,
        satdayRate=_STRING,
        satdayMin=_STRING,
        sunPHRate=_STRING,
        sunPHMin=_STRING,
    ),
)

# GeoJSON coordinates are parsed in a second step because their nesting depth depends on the type.
GEOMETRY = _struct(type=_STRING, coordinates=_STRING)
