"""Toxicity classifier using logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Features are hashed unigrams, bigrams and 1-skip bigrams. The 4- to 8-byte prefixes of longer words
are also included, so inflected forms share features regardless of stem length. Each feature has
its own learning rate, and L1 regularization drives nearly all weights to zero. The resulting model
is small enough to broadcast, so scoring needs no shuffle.

Words are split on ASCII whitespace and punctuation, and ASCII case is ignored.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotwise.llm.arrays import GOLDEN_GAMMA, to_binary_column, distinct, mix64
from lotwise.llm.labels import SampleLimits, sample_labelled_documents
from lotwise.llm.tasks import (
    nest_row,
    map_batches,
    score_text,
    iter_text_slices,
    unnest_row,
)
from lotwise.llm.text import SPLIT_ON_PUNCTUATION, Texts, hash_windows

THRESHOLD = 0.5
_STEM_BYTES = range(4, 9)
_FILTER_SLOTS = 1 << 18
_HASH_RANGES = 16


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` is the penalty per epoch. A feature gets a nonzero weight only if it corrects more than
    that much error per epoch, so the model never memorizes a single example.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.2
    l2: float = 0.0
    passes: int = 12
    sample: SampleLimits = SampleLimits(rows=20_000, text_bytes=40 << 20)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic model: sorted feature hashes, their nonzero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        row_ids, hashes = _extract_features(texts)
        prefilter = np.zeros(_FILTER_SLOTS, bool)
        prefilter[self.features & (_FILTER_SLOTS - 1)] = True
        candidates = np.flatnonzero(prefilter[hashes & (_FILTER_SLOTS - 1)])
        matches, feature_indices = _lookup_hashes(self.features, hashes[candidates])
        row_feature_keys = distinct(
            row_ids[candidates[matches]] << 32 | feature_indices
        )
        weight_sums = np.bincount(
            row_feature_keys >> 32,
            self.weights[row_feature_keys & 0xFFFFFFFF],
            len(texts),
        )
        return _sigmoid(weight_sums + self.intercept)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, ftrl: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train on the output of ``sample_labelled_documents``, limited by ``ftrl.sample``.

    Label 1 means toxic. With no labelled documents, the model classifies every text as non-toxic.
    """

    def featurize_batch(batch):
        for text_slice in iter_text_slices(batch["text"]):
            row_ids, hashes = _extract_features(batch["text"][text_slice])
            row_feature_keys = distinct(row_ids << 32 | hashes)
            bounds = np.searchsorted(
                row_feature_keys >> 32,
                np.arange(text_slice.stop - text_slice.start + 1),
            )
            features = to_binary_column(row_feature_keys.astype(np.uint32), bounds)
            yield dict(
                place=batch["place"][text_slice],
                label=batch["label"][text_slice],
                features=features,
            )

    sample_df = sample_labelled_documents(docs, labels, ftrl.sample)
    table = map_batches(
        sample_df, featurize_batch, "place int, label double, features binary"
    ).toArrow()
    if not len(table):
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), -np.inf)
    order = np.argsort(table["place"].to_numpy())
    examples = [
        np.frombuffer(table["features"][row].as_buffer(), np.uint32) for row in order
    ]
    vocabulary = _find_recurring_features(examples)
    examples = [
        _lookup_hashes(vocabulary, hashes)[1].astype(np.int32) for hashes in examples
    ]
    weights = train_ftrl(
        examples, table["label"].to_numpy()[order], len(vocabulary), ftrl
    )
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        vocabulary[nonzero_indices], weights[nonzero_indices], float(weights[-1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, based only on ``text``, and ``predicted``, 1 where ``score >= threshold``.

    Texts with no words are scored using only the intercept.
    """
    scored_df = docs.withColumn("score", score_text(docs.sparkSession, model.score))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the documents that the model classifies as toxic."""
    scored_df = score_toxicity(nest_row(docs, text=col("text")), model, threshold)
    return unnest_row(scored_df.filter("predicted = 0"))


def train_ftrl(
    examples: list[np.ndarray], labels: np.ndarray, num_features: int, ftrl: FtrlConfig
) -> np.ndarray:
    """Fit weights for binary features ``0..num_features - 1``, then an intercept exempt from L1."""
    z = np.zeros(num_features + 1)
    sqrt_n = np.zeros(num_features + 1)

    def compute_weights(active_z, active_sqrt_n, l1_penalty):
        thresholded_z = active_z - np.clip(active_z, -l1_penalty, l1_penalty)
        thresholded_z[-1] = active_z[-1]
        return -thresholded_z / ((ftrl.beta + active_sqrt_n) / ftrl.alpha + ftrl.l2)

    shuffle = np.random.default_rng(0).permutation
    for epoch in range(1, ftrl.passes + 1):
        for row in shuffle(len(examples)):
            active = np.append(examples[row], num_features)
            active_z, active_sqrt_n = z[active], sqrt_n[active]
            weights = compute_weights(active_z, active_sqrt_n, ftrl.l1 * epoch)
            gradient = _sigmoid(weights.sum()) - labels[row]
            sqrt_n[active] = new_sqrt_n = np.sqrt(active_sqrt_n**2 + gradient**2)
            z[active] = (
                active_z
                + gradient
                - (new_sqrt_n - active_sqrt_n) / ftrl.alpha * weights
            )
    return compute_weights(z, sqrt_n, ftrl.l1 * ftrl.passes)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 32-bit hash of every feature occurrence."""
    words = Texts.of(texts).words(SPLIT_ON_PUNCTUATION)
    word_row_ids = words.rows()
    word_sizes = words.ends - words.starts
    row_ids = [word_row_ids]
    hashes = [mix64(words.hashes)]
    for prefix_size in _STEM_BYTES:
        longer_words = np.flatnonzero(word_sizes > prefix_size)
        row_ids.append(word_row_ids[longer_words])
        hashes.append(
            hash_windows(words.octets, words.starts[longer_words], prefix_size)
        )
    for distance in (1, 2):
        in_same_text = word_row_ids[distance:] == word_row_ids[:-distance]
        pair_hashes = (
            words.hashes[:-distance] * GOLDEN_GAMMA + words.hashes[distance:] + distance
        )
        row_ids.append(word_row_ids[distance:][in_same_text])
        hashes.append(mix64(pair_hashes[in_same_text]))
    return np.concatenate(row_ids), np.concatenate(hashes).astype(np.uint32)


def _find_recurring_features(examples: list[np.ndarray]) -> np.ndarray:
    """Return the sorted feature hashes that occur in at least two examples.

    Rarer features could not overcome the L1 penalty. Each example must be sorted. Hashes are
    processed one range at a time to avoid copying all examples at once.
    """
    split_points = (np.arange(1, _HASH_RANGES) * (1 << 32) // _HASH_RANGES).astype(
        np.uint32
    )
    bounds = np.array(
        [
            [0, *np.searchsorted(example, split_points), len(example)]
            for example in examples
        ]
    )
    recurring = []
    for starts, ends in pairwise(bounds.T):
        example_ranges = zip(examples, starts, ends, strict=True)
        hashes = np.sort(
            np.concatenate(
                [example[start:end] for example, start, end in example_ranges]
            )
        )
        recurring.append(distinct(hashes[1:][hashes[1:] == hashes[:-1]]))
    return np.concatenate(recurring)


def _lookup_hashes(
    vocabulary: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes in a sorted vocabulary and return each match's input and vocabulary index."""
    positions = np.searchsorted(vocabulary, hashes)
    in_bounds = np.flatnonzero(positions < len(vocabulary))
    matches = in_bounds[vocabulary[positions[in_bounds]] == hashes[in_bounds]]
    return matches, positions[matches]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
