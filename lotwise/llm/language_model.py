"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

``P_n(w | h) = weight * count(h w) / count(h) + (1 - weight) * P_(n-1)(w | h')``, down to a uniform
distribution over the vocabulary plus one unknown word. The weight depends on the order and on the
bucket of ``count(h)``. To fit the weights, a subset of the training documents (the deleted split)
is subtracted from the counts, and its likelihood is maximised by expectation-maximisation, one
order at a time. Scoring then uses the counts of all training documents.

Counts are neither pruned nor sampled, and are never collected to the driver. A token is either a
word, split on ASCII whitespace and ignoring ASCII case, or an end-of-text marker. N-grams are
compared by 64-bit hash.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    log2,
    pmod,
    rint,
    when,
    xxhash64,
)

from lotwise.llm.arrays import GOLDEN_GAMMA, mix64
from lotwise.llm.blocks import BLOCK_BYTES, Block, Blocks
from lotwise.llm.tally import aggregate_by_key, read_block_totals
from lotwise.llm.tasks import Columns, materialize_rows
from lotwise.llm.text import Texts
from lotwise.workspace import brief_scratch

# Block kinds: scored only, always counted, and counted except when fitting the weights.
_SCORED, _KEPT, _DELETED = range(3)
_START, _END = np.uint64(1), np.uint64(2)
_BYTES_PER_TOKEN = 6
# Bucket b holds contexts with counts from 2 ** (b - 1) to 2 ** b - 1; bucket 0 holds unseen ones.
_BUCKETS = 64
# Quantize likelihood ratios to this many steps per doubling to bound the histogram size.
_RATIO_STEPS = 16
_PSEUDOCOUNT = 0.1


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    deleted_one_in: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false, then score every document.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``train_tokens`` and two log10 probabilities for each row: ``score`` under this model, and
    ``base_score`` under a unigram model with add-0.1 smoothing.

    An empty text is a single end token. A null ``held_out`` is treated as true. Duplicate rows are
    all counted, and identical texts go to the same side of the deleted split so that leakage does
    not inflate the higher-order weights. With no training documents, every score is 0.
    """
    is_deleted = pmod(xxhash64(coalesce("text", lit(""))), deleted_one_in) == 0
    kind = when(~held_out, when(is_deleted, _DELETED).otherwise(_KEPT)).otherwise(
        _SCORED
    )
    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"), "text", kind.alias("kind")
    )
    blocks = Blocks.of(rows, block_bytes, kind="kind")

    # Materialize each order separately so that only one order's n-grams are shuffled at a time.
    counts = [
        materialize_rows(_count_ngrams(blocks, size), f"{size}-gram-counts")
        for size in range(1, order + 1)
    ]
    vocabulary, train_tokens = _get_vocabulary_stats(counts[0])
    ngram_counts = reduce(DataFrame.union, counts)
    with brief_scratch(blocks.spark):
        weights = _fit_interpolation_weights(
            blocks.of_kind(_DELETED), ngram_counts, order, vocabulary, train_tokens
        )
    return blocks.join(
        ngram_counts,
        partial(
            _score_block,
            weights=weights,
            vocabulary=vocabulary,
            train_tokens=train_tokens,
        ),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )


def fit_mixture_weights(
    buckets: np.ndarray, ratios: np.ndarray, event_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's higher-order weight by expectation-maximisation.

    ``event_counts`` is a histogram of held-out events by bucket and by ratio of the higher-order
    to the lower-order estimate. A pseudocount of one per order keeps the weights strictly between
    0 and 1. Unseen contexts have no estimate, so bucket 0 gets zero weight.
    """
    weights = np.full(_BUCKETS, 0.5)
    bucket_totals = np.bincount(buckets, event_counts, _BUCKETS)
    for _ in range(500):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            event_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            _BUCKETS,
        )
        prev_weights = weights
        weights = (expected_counts + 1) / (bucket_totals + 2)
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    weights[0] = 0
    return weights


class _BlockTokens:
    """The tokens of a block: each text's words followed by an end token."""

    def __init__(self, block: Block) -> None:
        words = Texts.of(block.rows["text"]).words()
        self._hashes = np.insert(words.hashes, words.bounds[1:], _END)
        self.bounds = words.bounds + np.arange(len(words.bounds))

    def ngrams(self, size: int) -> np.ndarray:
        """Hash the n-gram ending at each token, left-padding each text with start tokens."""
        hashes = mix64(self._hashes)
        for _ in range(size - 1):
            hashes = mix64(self._before(hashes, _START) * GOLDEN_GAMMA + self._hashes)
        return hashes

    def counts(self, answers: pa.Table, order: int) -> list[np.ndarray]:
        """Return the count of the n-gram ending at each token, for each size up to ``order``.

        ``answers`` holds the aggregated counts; those with a negative ``size`` are subtracted.
        """
        result = []
        for size in range(1, order + 1):
            total_counts, deleted_counts = (
                read_block_totals(
                    answers.filter(pc.equal(answers["size"], sign * size))
                )
                for sign in (1, -1)
            )
            net_counts = (
                total_counts - deleted_counts if len(deleted_counts) else total_counts
            )
            result.append(
                net_counts[np.unique(self.ngrams(size), return_inverse=True)[1]]
            )
        return result

    def estimates(
        self, counts: list[np.ndarray], total_tokens: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every token's maximum-likelihood estimate and context bucket, for each order."""
        # Each text has one end token, so its count is also the count of the start context.
        num_texts = counts[0][-1]
        context_counts = np.full(len(counts[0]), total_tokens)
        for count in counts:
            yield count / np.maximum(context_counts, 1), np.frexp(context_counts)[1]
            context_counts = self._before(count, num_texts)

    def _before(self, values: np.ndarray, fill_value: np.integer) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted


def _count_ngrams(blocks: Blocks, size: int) -> DataFrame:
    """Count how often each block's n-grams occur in the training documents in ``blocks``."""

    def count_block(block):
        ngrams, counts = np.unique(_BlockTokens(block).ngrams(size), return_counts=True)
        return ngrams, counts * (block.kind != _SCORED)

    return aggregate_by_key(blocks, count_block, _BYTES_PER_TOKEN).withColumn(
        "size", lit(size)
    )


def _get_vocabulary_stats(unigram_counts: DataFrame) -> tuple[int, int]:
    """Return the vocabulary size and total token count."""
    shards = unigram_counts.select("shard", "shard_keys", "shard_total").distinct()
    vocab_size, total_tokens = shards.agg(
        F.sum("shard_keys"), F.sum("shard_total")
    ).first()
    return vocab_size or 0, total_tokens or 0


def _fit_interpolation_weights(
    deleted_blocks: Blocks,
    answers: DataFrame,
    order: int,
    vocabulary: int,
    train_tokens: int,
) -> list[np.ndarray]:
    """Fit each order's bucket weights so that the kept split best predicts the deleted split."""
    deleted_counts = reduce(
        DataFrame.union,
        (_count_ngrams(deleted_blocks, size) for size in range(1, order + 1)),
    )
    deleted_counts = materialize_rows(
        deleted_counts.withColumn("size", -col("size")), "deleted-counts"
    )
    kept_tokens = (
        train_tokens - _get_vocabulary_stats(deleted_counts.filter("size = -1"))[1]
    )

    def estimate_block(block, block_counts):
        tokens, columns = _BlockTokens(block), {}
        estimates = tokens.estimates(tokens.counts(block_counts, order), kept_tokens)
        for level, (estimate, bucket) in enumerate(estimates):
            columns |= {
                f"estimate_{level}": estimate.astype(np.float32),
                f"bucket_{level}": bucket,
            }
        return columns

    schema = ", ".join(
        f"estimate_{level} float, bucket_{level} int" for level in range(order)
    )
    combined_counts = answers.filter(col("kind") == _DELETED).union(deleted_counts)
    events = materialize_rows(
        deleted_blocks.join(combined_counts, estimate_block, schema), "deleted-tokens"
    )

    weights = []
    lower_order_prob = lit(1 / (vocabulary + 1))
    for level in range(order):
        estimate, bucket = col(f"estimate_{level}"), col(f"bucket_{level}")
        ratio = F.pow(
            2, rint(log2(estimate / lower_order_prob) * _RATIO_STEPS) / _RATIO_STEPS
        )
        histogram = events.groupBy(bucket, coalesce(ratio, lit(0.0))).count().collect()
        buckets, ratios, event_counts = (
            np.array(sorted(histogram), float).reshape(-1, 3).T
        )
        weights.append(
            fit_mixture_weights(buckets.astype(np.int64), ratios, event_counts)
        )
        weight = get(lit(weights[-1]), bucket)
        lower_order_prob = weight * estimate + (1 - weight) * lower_order_prob
    return weights


def _score_block(
    block: Block,
    answers: pa.Table,
    weights: list[np.ndarray],
    vocabulary: int,
    train_tokens: int,
) -> Columns:
    tokens = _BlockTokens(block)
    counts = tokens.counts(answers, len(weights))
    probability = np.full(len(counts[0]), 1 / (vocabulary + 1))
    estimates = tokens.estimates(counts, train_tokens)
    for bucket_weights, (estimate, bucket) in zip(weights, estimates, strict=True):
        probability += bucket_weights[bucket] * (estimate - probability)
    unigram_prob = (counts[0] + _PSEUDOCOUNT) / (
        train_tokens + _PSEUDOCOUNT * (vocabulary + 1)
    )
    doc_starts = tokens.bounds[:-1]
    return {
        "doc_id": block.rows["doc_id"],
        "held_out": pc.equal(block.rows["kind"], _SCORED),
        "n_tokens": np.diff(tokens.bounds),
        "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
        "train_tokens": np.full(len(doc_starts), train_tokens),
        "base_score": np.add.reduceat(np.log10(unigram_prob), doc_starts),
        "score": np.add.reduceat(np.log10(probability), doc_starts),
    }
