"""Streaming jobs. Each returns its output table after the query terminates.

``inbox`` is a source directory watched for new Parquet files. If omitted, the job creates one
under ``output`` and starts by replaying the stored input table. With a trigger ``interval`` such
as ``"1 minute"`` the query keeps running; otherwise it processes all available data and stops.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotwise.models.bundle import load_bundle
from lotwise.operators.geocoding import attach_walk_metrics, first_hits
from lotwise.operators.nearest import SiteIndex
from lotwise.operators.pricing import materialize_price_list
from lotwise.operators.readings import materialize_hourly_counts
from lotwise.operators.recommending import model_forecaster, previous_day_forecaster
from lotwise.plans.inputs import load_tariff_slots
from lotwise.schemas import TABLES
from lotwise.sources.outputs import Output
from lotwise.sources.snapshots import stream_snapshots
from lotwise.sources.tables import read_table, read_tables
from lotwise.streaming import hourly, polls, serving, sites
from lotwise.streaming.running import StreamTarget, replay, stream_table
from lotwise.workspace import materialize


def _run_stream(
    start: Callable[[DataFrame, StreamTarget], StreamingQuery],
    target: StreamTarget,
    data_dir: str,
    table: str,
    inbox: str | None,
) -> None:
    spark = target.spark
    if inbox:
        start(stream_table(spark, inbox, TABLES[table]), target).awaitTermination()
    else:
        replay(read_table(spark, data_dir, table), target, start)


def _create_target(
    spark: SparkSession, output: str | None, interval: str | None
) -> StreamTarget:
    return StreamTarget(spark, Output(spark, output).folder, interval)


def stream_availability(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    inbox: str | None = None,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the availability table as poll documents arrive.

    If set, ``documents`` is a directory of raw JSON files to watch instead of ``inbox``.
    """
    target = _create_target(spark, output, interval)
    if documents:
        polls.start_availability(
            stream_snapshots(spark, documents), target
        ).awaitTermination()
    else:
        _run_stream(polls.start_availability, target, data_dir, "feed_snapshots", inbox)
    return polls.read_availability(target)


def stream_latest_per_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the hourly lookup table as readings arrive, including arbitrarily late data."""
    target = _create_target(spark, output, interval)
    _run_stream(hourly.start_latest_per_hour, target, data_dir, "availability", inbox)
    return hourly.read_latest_per_hour(target)


def stream_baseline_error(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the previous-day baseline's forecast error per car park as readings arrive."""
    target = _create_target(spark, output, interval)
    _run_stream(hourly.start_baseline_error, target, data_dir, "availability", inbox)
    return hourly.read_baseline_error(target)


def stream_current_availability(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
    interval: str | None = None,
    buckets: int = sites.DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Maintain a table of the latest valid count for each car park and lot type.

    A new table has ``buckets`` partitions; each micro-batch rewrites only the affected ones.
    """
    start = partial(sites.start_current_availability, buckets=buckets)
    target = _create_target(spark, output, interval)
    _run_stream(start, target, data_dir, "availability", inbox)
    return sites.read_current_availability(target)


def stream_site_capacity(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
    interval: str | None = None,
    buckets: int = sites.DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Update capacity estimates incrementally as readings arrive, without rereading the history.

    A new table has ``buckets`` partitions; each micro-batch rewrites only the affected ones.
    """
    start = partial(sites.start_site_capacity, buckets=buckets)
    target = _create_target(spark, output, interval)
    _run_stream(start, target, data_dir, "availability", inbox)
    return sites.read_site_capacity(target)


def stream_price_stays(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Price stays as they arrive, using a snapshot of the tariffs taken at startup."""
    slots = load_tariff_slots(spark, data_dir)
    carparks_with_tariff = slots.selectExpr("carpark_code AS carpark_id").distinct()
    prices = materialize_price_list(carparks_with_tariff, slots)
    target = _create_target(spark, output, interval)
    _run_stream(
        partial(serving.start_price_stays, prices=prices),
        target,
        data_dir,
        "stays",
        inbox,
    )
    return serving.read_priced_stays(target)


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
    interval: str | None = None,
    bundle: str | None = None,
) -> DataFrame:
    """Rank car parks for a stream of requests, processing each request exactly once.

    Forecasts use the model published in ``bundle`` if given, otherwise the previous-day baseline.
    """
    availability, carparks, gazetteer, routes = read_tables(
        spark, data_dir, "availability", "carparks", "gazetteer", "walk_routes"
    )
    if bundle:
        model = load_bundle(spark, bundle)
        forecaster = partial(
            model_forecaster, model.site_features(carparks), scorer=model.predict
        )
    else:
        forecaster = previous_day_forecaster
    geocode_hits = materialize(first_hits(gazetteer), "hits")
    postal_codes = geocode_hits.withColumnRenamed("search_value", "postal_code")
    walks = attach_walk_metrics(
        SiteIndex(carparks).nearest(postal_codes, "postal_code"), routes
    )
    start = partial(
        serving.start_recommendations,
        hits=geocode_hits,
        walks=materialize(walks, "walks"),
        prices=materialize_price_list(carparks, load_tariff_slots(spark, data_dir)),
        hourly=materialize_hourly_counts(availability),
        forecaster_from=forecaster,
    )
    target = _create_target(spark, output, interval)
    _run_stream(start, target, data_dir, "requests", inbox)
    return serving.read_recommendations(target)
