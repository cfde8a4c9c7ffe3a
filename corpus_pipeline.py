"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result is
checkpointed to Parquet, so losing an executor never recomputes an earlier stage. All stages except
the last preserve their input columns. Null text is treated as empty, and an empty input produces
an empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from lotwise.llm.decontamination import drop_contaminated
from lotwise.llm.inputs import read_corpus_table, read_training_labels, load_tokenizer
from lotwise.llm.jaccard import JaccardJoinConfig, drop_near_duplicates
from lotwise.llm.packing import pack_documents
from lotwise.llm.suffix_dedup import SuffixSearchConfig, remove_repeated_spans
from lotwise.llm.tasks import materialize_with_cleanup
from lotwise.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Each row is classified by its own text.

    The classifier is trained on the ``labels`` and ``documents`` tables in ``data_dir``.
    """
    training_docs = read_corpus_table(spark, data_dir, "documents")
    return drop_toxic(
        docs,
        fit_toxicity(training_docs, read_training_labels(spark, data_dir, "toxic")),
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of five-word shingles, keeping the smallest id.

    Exact duplicate rows are reduced to one. Texts with no words never match, so all are kept.
    """
    return drop_near_duplicates(docs, JaccardJoinConfig(words=5, threshold=0.8))


def without_repeated_spans(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove spans of 50+ bytes that occur in a document with a smaller id, and update ``n_chars``.

    All rows are kept, even if their text becomes empty.
    """
    deduped_docs = remove_repeated_spans(docs, SuffixSearchConfig(length=50))
    if "n_chars" not in docs.columns:
        return deduped_docs
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_docs.withColumn("n_chars", coalesce(n_chars, "n_chars"))


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Each row is checked by its own text."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each chunk's token ``ids``, checksum and position in a 4096-token sequence.

    Every row is packed; a row with no text contributes only its end-of-text token.
    """
    return pack_documents(docs, load_tokenizer()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_spans),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, data_dir)
        )
    return docs
