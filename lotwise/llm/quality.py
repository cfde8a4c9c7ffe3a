"""A k-nearest-neighbour (k-NN) document quality classifier in a latent semantic space.

Each word contributes three hashed features: the word itself, its shape (the classes of its first
and last character, and its length) and the distance to its previous occurrence. Unlike individual
words, shape and recency generalize across topics and languages. The projection is fitted on the
labelled sample using latent semantic analysis (Deerwester et al., 1990). The sample's latent
vectors are broadcast and compared with every document in batches, so scoring needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotwise.llm.arrays import (
    to_binary_column,
    from_binary_column,
    hash_to_bucket,
    mix64,
)
from lotwise.llm.labels import SampleLimits, sample_labelled_documents
from lotwise.llm.tasks import map_batches, score_text, iter_text_slices
from lotwise.llm.text import Texts

THRESHOLD = 0.3
_WORD_TERMS = 640
_SHAPE_TERMS = 352
_RECENCY_TERMS = 32
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECENCY_TERMS
_COSINES_PER_BATCH = 1 << 21

# Lowercase, uppercase, digit and non-ASCII bytes form one class each; any other byte is its own.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
for _kind in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _BYTE_CLASSES[list(_kind.encode())] = ord(_kind[0])
_BYTE_CLASSES[128:] = 128


@dataclass(frozen=True)
class KnnConfig:
    """The number of latent dimensions, the number of neighbours and the training sample limits.

    Each vote is weighted by its cosine similarity raised to the power ``sharpness``. Similarities
    between texts are all fairly high, so without the exponent a few close neighbours from a rare
    class would be outvoted by distant ones.
    """

    dimensions: int = 48
    neighbours: int = 7
    sharpness: float = 16.0
    sample: SampleLimits = SampleLimits(rows=8192, text_bytes=256 << 20)


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN model: the term-to-latent projection and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    voting: KnnConfig

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours."""
        if not len(self.labels):
            return np.ones(len(texts))
        embeddings = self.embed(texts)
        batch_size = max(_COSINES_PER_BATCH // len(self.labels), 1)
        batches = np.split(embeddings, range(batch_size, len(embeddings), batch_size))
        return np.concatenate([self._vote(batch @ self.vectors.T) for batch in batches])

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's latent unit vector, or a zero vector if it has no words."""
        return _normalize_rows(_term_weights(texts) @ self.projection)

    def _vote(self, cosines: np.ndarray) -> np.ndarray:
        k = min(self.voting.neighbours, len(self.labels))
        nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
        weights = (
            np.maximum(np.take_along_axis(cosines, nearest, 1), 0)
            ** self.voting.sharpness
        )
        votes = (weights * self.labels[nearest]).sum(axis=1)
        total_weight = weights.sum(axis=1)
        default_scores = np.full(len(votes), self.labels.mean())
        return np.divide(
            votes, total_weight, out=default_scores, where=total_weight > 0
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, voting: KnnConfig = KnnConfig()
) -> QualityModel:
    """Fit a model on a labelled sample limited by ``voting.sample``. Label 1 means good quality.

    If there are no labelled documents, the model scores every text as 1.
    """

    def extract_features(batch):
        for row_slice in iter_text_slices(batch["text"]):
            weights = _term_weights(batch["text"][row_slice]).astype(np.float32)
            terms = to_binary_column(
                weights.ravel(), _NUM_TERMS * np.arange(len(weights) + 1)
            )
            yield dict(
                place=batch["place"][row_slice],
                label=batch["label"][row_slice],
                terms=terms,
            )

    sample_df = sample_labelled_documents(docs, labels, voting.sample)
    table = map_batches(
        sample_df, extract_features, "place int, label double, terms binary"
    ).toArrow()
    table = table.sort_by("place")
    weights = from_binary_column(table["terms"], np.float32)[0].reshape(-1, _NUM_TERMS)

    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    tfidf = _normalize_rows(weights * idf.astype(np.float32))
    # Get the right singular vectors from the small term-by-term matrix, by ascending singular value.
    components = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))[1]
    projection = (
        idf[:, None]
        * components[:, _NUM_TERMS - min(voting.dimensions, len(weights)) :]
    )
    vectors = _normalize_rows(weights @ projection)
    return QualityModel(projection, vectors, table["label"].to_numpy(), voting)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, computed from the text only, and ``predicted``, 1 if ``score >= threshold``.

    A text with no similar labelled document, such as one with no words, gets the mean label.
    """
    scored_df = docs.withColumn("score", score_text(docs.sparkSession, model.score))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix holding the square root of each term count."""
    content = Texts.of(texts)
    words = content.words()
    row_ids = words.rows()

    first_class, last_class = (
        _BYTE_CLASSES[content.data[pos]] for pos in (words.starts, words.ends - 1)
    )
    length_bucket = np.frexp(words.ends - words.starts)[1].astype(np.uint64)
    shape_hashes = mix64(first_class << 16 | last_class << 8 | length_bucket)

    # A stable sort by (text, word) puts each occurrence of a word right after the previous one.
    keys = words.hashes + mix64(row_ids.view(np.uint64))
    order = np.argsort(keys, kind="stable")
    gaps = np.zeros(len(row_ids), np.int64)
    gaps[order[1:]] = np.diff(order) * (np.diff(keys[order]) == 0)

    term_ids = (
        hash_to_bucket(mix64(words.hashes), _WORD_TERMS),
        _WORD_TERMS + hash_to_bucket(shape_hashes, _SHAPE_TERMS),
        _WORD_TERMS + _SHAPE_TERMS + np.frexp(gaps)[1],
    )
    flat_indices = np.concatenate([row_ids * _NUM_TERMS + ids for ids in term_ids])
    return np.sqrt(
        np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS)
    ).reshape(-1, _NUM_TERMS)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
