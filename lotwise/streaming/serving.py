"""Streaming stay pricing and recommendations with exactly-once output.

Prices and nearest car parks are precomputed, so each micro-batch only needs to look them up.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotwise.operators.forecasting import SERVING_DEPTH
from lotwise.operators.geocoding import unlocated_requests
from lotwise.operators.pricing import price_batch
from lotwise.operators.recommending import REQUEST_TIME, Forecaster, recommend
from lotwise.streaming.running import StreamTarget

_PRICED_STAYS_SCHEMA = (
    "stay_id bigint, carpark_id string, rounded_start timestamp_ntz, source_sys string, "
    "rate decimal(12,2)"
)
_RECOMMENDATIONS_SCHEMA = (
    "request_id bigint, carpark_id string, predicted_availability int, "
    "total_distance_in_km double, rate decimal(12,2), recommendation_score double, rank int"
)


def start_price_stays(
    stays: DataFrame, target: StreamTarget, prices: DataFrame
) -> StreamingQuery:
    """Append stays to ``priced_stays``, using ``prices`` from ``materialize_price_list``."""
    schema = StructType.fromDDL(_PRICED_STAYS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.write_batch(
            "priced_stays", price_batch(batch_df, prices).to(schema), batch_id
        )

    return target.start(stays, process_batch)


def read_priced_stays(target: StreamTarget) -> DataFrame:
    """Read all stays priced so far."""
    return target.read_batches("priced_stays", _PRICED_STAYS_SCHEMA).drop("batch_id")


def start_recommendations(
    requests: DataFrame,
    target: StreamTarget,
    hits: DataFrame,
    walks: DataFrame,
    prices: DataFrame,
    hourly: DataFrame,
    forecaster_from: Callable[[DataFrame], Forecaster],
) -> StreamingQuery:
    """Append ranked car parks to ``recommendations``, and geocoding failures to ``rejects``.

    ``hits`` comes from ``first_hits``, and ``walks`` holds the candidate car parks for all hits.
    ``hourly`` is partitioned by ``reading_date``, and each micro-batch is forecast from only the
    lookback window before its request dates.
    """
    price_fn = partial(price_batch, prices=prices, time=REQUEST_TIME)
    schema = StructType.fromDDL(_RECOMMENDATIONS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        request_dates = (
            batch_df.select(to_date(REQUEST_TIME)).dropna().distinct().collect()
        )
        lookback_dates = {
            day - timedelta(lag + 1)
            for (day,) in request_dates
            for lag in range(SERVING_DEPTH + 1)
        }
        forecaster = forecaster_from(
            hourly.filter(col("reading_date").isin(lookback_dates))
        )
        ranked_df = recommend(batch_df, walks, price_fn, forecaster).to(schema)
        target.write_batch("recommendations", ranked_df, batch_id)
        target.write_batch("rejects", unlocated_requests(batch_df, hits), batch_id)

    return target.start(requests, process_batch)


def read_recommendations(target: StreamTarget) -> DataFrame:
    """Read all recommendations generated so far."""
    return target.read_batches("recommendations", _RECOMMENDATIONS_SCHEMA).drop(
        "batch_id"
    )
