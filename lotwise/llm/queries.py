"""Jobs that run the corpus operators on the tables in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from lotwise.llm.decontamination import find_contamination
from lotwise.llm.embedding_dedup import RangeJoinConfig, find_near_duplicate_vectors
from lotwise.llm.inputs import (
    held_out,
    read_corpus_table,
    read_training_labels,
    load_tokenizer,
)
from lotwise.llm.jaccard import JaccardJoinConfig, jaccard_components
from lotwise.llm.language_model import score_documents
from lotwise.llm.packing import tokenize_and_split, assign_to_sequences
from lotwise.llm.quality import fit_quality, score_quality
from lotwise.llm.sentence_dedup import find_repeated_sentences
from lotwise.llm.sharding import assign_shards, shard_for_key, build_uniform_tree
from lotwise.llm.suffix_dedup import SuffixSearchConfig, find_repeated_spans
from lotwise.llm.tasks import materialize_rows
from lotwise.llm.toxicity import fit_toxicity, score_toxicity

NUM_SHARDS = 16


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    pieces_df = tokenize_and_split(
        read_corpus_table(spark, data_dir, "documents"), load_tokenizer()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return assign_to_sequences(
        pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards, and report their shard after adding a 17th in a new region."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = shard_for_key(col("doc_id"), build_uniform_tree(NUM_SHARDS + 1))
    sharded_df = assign_shards(
        materialize_rows(manifest_df, "manifest"), build_uniform_tree(NUM_SHARDS)
    )
    return sharded_df.withColumn("grown_shard", rebalanced_shard)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_components(docs, JaccardJoinConfig(words=3, threshold=0.9))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.93."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(
        embeddings_df, RangeJoinConfig(cosine=0.93), within="label"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains at least half of a benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans from the documents, keeping the first occurrence."""
    return find_repeated_sentences(read_corpus_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 50+ byte matches with earlier ones and hash the remaining bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_repeated_spans(docs, SuffixSearchConfig(length=50)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, classifying scores of 0.5 or more as toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    scored_df = score_toxicity(docs, model, threshold=0.5)
    return scored_df.select(
        "doc_id", held_out(5).alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, classifying scores of 0.3 or more as good."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    scored_df = score_quality(docs, model, threshold=0.3)
    return scored_df.select(
        "doc_id", held_out(5).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 90% of the documents."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), held_out(10)
    )
