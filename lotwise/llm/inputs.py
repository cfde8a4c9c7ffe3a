"""Input tables, holdout splits and tokenizer shared by the corpus jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from lotwise.llm.tokenizing import Encoder
from lotwise.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(num_folds: int) -> Column:
    """Return a predicate that holds out one fold by ``doc_id`` hash, plus all null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) for the 80% training split of ``labels``."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out(5))
    return labels.select("doc_id", col(label_col).alias("label"))


def load_tokenizer() -> Encoder:
    """Load the tokenizer for training sequences from ``$TOKENIZER_DIR``."""
    return Encoder.from_file("word_bpe_49k.json", end_id=2, by_word=True)
