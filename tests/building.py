"""Test data builders. All IDs, names and documents built with these helpers are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lotwise.schemas import TABLES


def parse_ts(text: str) -> datetime:
    """Parse a string such as ``04-14 10:30`` as a timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def _to_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the input table ``name``. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, records), TABLES[name])


def make_data_dir(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Create a data directory with the given tables. All other input tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars for a single column. Nulls sort last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def make_reading(
    site_id: str | None, time: str | datetime, lots: int | None, **overrides
) -> dict:
    """Build a reading, defaulting to the car lot type and the HDB feed."""
    timestamp = parse_ts(time) if isinstance(time, str) else time
    record = {"carpark_id": site_id, "timestamp": timestamp, "available_lots": lots}
    return record | {"lot_type": "C", "source": "hdb"} | overrides


def make_site(
    carpark_id: str, latitude: float = 1.3, longitude: float = 103.8, **overrides
) -> dict:
    """Build a record for a listed car park."""
    record = {"carpark_id": carpark_id, "latitude": latitude, "longitude": longitude}
    defaults = {
        "area": "NORTH",
        "address": "1 Test Road",
        "total_lots": 100,
        "agency": "HDB",
    }
    return record | defaults | {"dataset": "hdb"} | overrides


def make_gazetteer_row(
    search_value: str,
    rank: int,
    latitude: float | None,
    longitude: float | None,
    postal_code=None,
) -> dict:
    """Build a gazetteer record."""
    coordinates = {"latitude": latitude, "longitude": longitude}
    return {
        "search_value": search_value,
        "hit_rank": rank,
        "postal_code": postal_code,
    } | coordinates


def make_stay(stay_id: int, carpark_id: str | None, time: str | None) -> dict:
    """Build a stay record for pricing or forecasting."""
    return {
        "stay_id": stay_id,
        "carpark_id": carpark_id,
        "start_ts": time and parse_ts(time),
    }


def make_snapshot(
    delivery_id: int, feed: str, name_suffix: str, document: dict | str
) -> dict:
    """Build a snapshot record. ``name_suffix`` follows the feed prefix in the file name."""
    return {
        "delivery_id": delivery_id,
        "feed": feed,
        "file_name": f"{feed}_avail_{name_suffix}.json",
        "landed_at": parse_ts("04-20 12:00"),
        "payload": document if isinstance(document, str) else json.dumps(document),
    }


def make_lta_document(**lots_by_site) -> dict:
    """Build an LTA poll document with one car reading per site."""
    entries = [
        {"CarParkID": carpark_id, "AvailableLots": lots, "LotType": "C"}
        for carpark_id, lots in lots_by_site.items()
    ]
    return {"value": entries}


def read_parquet_values(spark: SparkSession, path: Path, *columns: str) -> list:
    """Read the Parquet table at ``path`` and collect it with ``values``."""
    return values(spark.read.parquet(str(path)), *columns)


def list_data_files(path: Path) -> set[Path]:
    """Recursively list the Spark part files under ``path``."""
    return set(path.rglob("part-*"))
