"""Daily pipeline, from ingesting new documents to generating recommendations."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lotwise.background import meanwhile
from lotwise.functions.clock import DEFAULT_HOLIDAYS
from lotwise.functions.hashing import fingerprint
from lotwise.models.bundle import Bundle, load_bundle
from lotwise.models.learners import BEST, Learner
from lotwise.operators.features import build_training_set
from lotwise.operators.feeds import registry_records
from lotwise.operators.sites import upsert_registry
from lotwise.plans.history import load_new_polls, open_history
from lotwise.plans.recommendations import answer_with_model
from lotwise.plans.sites import DEFAULT_RUN_TIME, publish_site_master
from lotwise.plans.training import publish_model
from lotwise.sources import files
from lotwise.sources.outputs import Output
from lotwise.sources.snapshots import load_delivered_snapshots
from lotwise.sources.tables import read_table

log = logging.getLogger(__name__)


def refresh_and_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    output: str | None = None,
    run_time: datetime | None = None,
    holidays: Sequence[date] = DEFAULT_HOLIDAYS,
    learner: Learner = BEST.learner,
) -> DataFrame:
    """Ingest new documents, rebuild the site master, retrain, publish and serve all requests.

    Each step reads the previous step's results under ``output`` and writes a completion marker.
    A rerun with the same ``run_time`` and documents resumes at the first step without a marker.
    Any other run executes all steps on the accumulated history. Invalid documents are appended
    to ``rejects``. Candidate selection and pricing run concurrently with retraining.
    """
    if output and run_time is None:
        raise ValueError(
            "Give a run_time with an output, so that each day's run has its own."
        )
    run_time = run_time or DEFAULT_RUN_TIME
    out = Output(spark, output)
    snapshots = load_delivered_snapshots(spark, data_dir, documents)
    history = open_history(
        out.path("history"), read_table(spark, data_dir, "availability")
    )

    def read_site_master() -> DataFrame:
        return spark.read.parquet(out.path("site_master"))

    def load_documents() -> None:
        load_new_polls(history, snapshots, out)

    def rebuild_site_master() -> None:
        existing_registry = read_table(spark, data_dir, "hdb_registry")
        registry = upsert_registry(existing_registry, registry_records(snapshots))
        publish_site_master(history.read(), registry, data_dir, out, run_time)

    def retrain() -> None:
        training_set = build_training_set(
            history.read(), read_site_master(), BEST.spec, holidays
        )
        publish_model(training_set, learner, out.path("bundle"), out)

    def retrain_and_load_model() -> Bundle:
        _run_once(spark, retrain, markers)
        return load_bundle(spark, out.path("bundle"))

    def answer_requests() -> None:
        requests = read_table(spark, data_dir, "requests")
        responses = answer_with_model(
            requests, history.read(), read_site_master(), model, data_dir, out
        )
        out.table("recommendations", responses)

    (input_fingerprint,) = snapshots.agg(
        fingerprint("file_name", "delivery_id")
    ).first()
    markers = out.path(f"runs/{run_time:%Y-%m-%d_%H-%M-%S}_{input_fingerprint}")
    for step in (load_documents, rebuild_site_master):
        _run_once(spark, step, markers)
    with meanwhile(spark, retrain_and_load_model) as model:
        _run_once(spark, answer_requests, markers)
    return spark.read.parquet(out.path("recommendations"))


def _run_once(spark: SparkSession, step: Callable[[], None], markers: str) -> None:
    marker_path = f"{markers}/{step.__name__}.done"
    if files.exists(spark, marker_path):
        log.info("%s is already done", step.__name__)
        return
    log.info("running %s", step.__name__)
    step()
    files.write_text(spark, marker_path)
