"""Size-limited sampling of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    octet_length,
    row_number,
    xxhash64,
)

from lotwise.llm.tasks import select_id_and_text, materialize_rows
from lotwise.operators.ordering import first_per_key


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes of text in a classifier's training sample."""

    rows: int
    text_bytes: int


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample documents as ``text``, ``label`` and ``place`` (rank in a deterministic shuffle).

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. Texts are
    deduplicated and conflicting labels are averaged. Documents are sampled by hash and never
    truncated; those larger than a tenth of the byte limit are skipped.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"), "label"
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    texts = (
        select_id_and_text(docs)
        .fillna("", "text")
        .withColumn("size", octet_length("text"))
    )
    labelled = texts.filter(col("size") <= limits.text_bytes // 10).join(
        broadcast(mean_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limits.rows)),
        "doc_id",
    )
    examples = first_per_key(labelled, ["doc_id"], ["text"]).groupBy("text", "size")
    examples = examples.agg(
        F.min("doc_id").alias("doc_id"), avg("label").alias("label")
    )
    examples = materialize_rows(
        examples.withColumn("draw", xxhash64("text")), "labelled-sample"
    )

    # This window uses a single partition, but holds at most ``limits.rows`` ids and sizes.
    window = Window.orderBy("draw", "doc_id")
    ranks = examples.select(
        "doc_id",
        row_number().over(window).alias("place"),
        F.sum("size").over(window).alias("bytes_so_far"),
    ).filter(col("bytes_so_far") <= limits.text_bytes)
    return examples.join(broadcast(ranks), "doc_id").select("place", "label", "text")
