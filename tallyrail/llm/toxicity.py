"""Toxicity scores from a sparse logistic regression on hashed word n-grams and skip-grams.

The optimiser is FTRL-Proximal (McMahan et al., "Ad click prediction", 2013).
"""

import tempfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyrail.llm.frames import annotate, deduplicate_by_id, whole_text
from tallyrail.llm.text import (
    NOT_ALPHANUMERIC,
    Words,
    iter_chunks,
    hash_ngrams,
    run_starts,
)

# Word offsets for each feature type: unigrams, bigrams, and bigrams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))

# Each feature type is hashed to this many bits, which bounds the model size. The bias comes last.
FEATURE_BITS = 20
BIAS_INDEX = len(NGRAM_OFFSETS) << FEATURE_BITS

# Features encode presence, not counts. Word pairs far outnumber unigrams, so they are scaled down.
PAIR_FEATURE_VALUE = 0.5


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL-Proximal hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    A weight stays exactly zero until its accumulated gradient exceeds ``l1`` in magnitude.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    epochs: int = 10

    def fit(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Fit on each example's distinct feature indices and 0/1 label, and return all weights."""
        z, grad_norms = np.zeros((2, BIAS_INDEX + 1), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(examples)):
                features = examples[row].astype(np.intp)
                values = _values(features)
                prev_z = z[features]
                prev_norms = grad_norms[features]
                weights = self._weights(prev_z, prev_norms)
                gradients = float(_sigmoid(weights @ values) - labels[row]) * values
                grad_norms[features] = new_norms = np.sqrt(
                    prev_norms * prev_norms + gradients * gradients
                )
                z[features] = (
                    prev_z + gradients - (new_norms - prev_norms) / self.alpha * weights
                )
        return self._weights(z, grad_norms)

    def _weights(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + grad_norms) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model holding the non-zero weights and their feature indices."""

    features: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    learner: FtrlSettings = FtrlSettings(),
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents that have ``labels`` (doc_id, toxic).

    At most ``max_examples`` labels are sampled by id hash, and only that sample is broadcast.
    Training runs in a single task so that all gradients for a rare word accumulate towards the
    ``l1`` threshold. The task spools features to a temporary file and rereads them each epoch.

    Labels with a null id or a value other than 0 or 1 are ignored. An id is toxic if any of its
    labels is 1. Documents are deduplicated by id, keeping the lexicographically greatest text, so
    duplicates carry no extra weight. With no training examples, every score is 0.5.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic in (0, 1)")
        .dropna()
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    texts = documents.select("doc_id", whole_text().alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "doc_id").selectExpr(
        "doc_id", "(text, toxic) as row"
    )
    examples = deduplicate_by_id(labelled).select("doc_id", "row.*")
    fitted = examples.repartition(1).mapInArrow(
        lambda batches: _fit(batches, learner), "feature long, weight double"
    )
    weights_table = fitted.toArrow().sort_by("feature")
    return ToxicityModel(*(column.to_numpy() for column in weights_table.columns))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` for each full ``text``, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Text is lower-cased and split on non-alphanumeric ASCII characters. Null or empty text is scored
    using only the bias. All rows are preserved, including duplicates, and no shuffle is needed.
    Empty input produces empty output. Existing columns with the output names are overwritten.
    """

    def make_scorer():
        effects = np.zeros(BIAS_INDEX + 1)
        effects[model.features] = model.weights * _values(model.features)
        return partial(_score, effects, effects != 0)

    scored = annotate(documents, "score double", make_scorer)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extract_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's distinct feature indices. ``feature_mask`` filters all but the bias."""
    words = Words.of(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    key_arrays = [np.arange(len(texts)) << 32 | BIAS_INDEX]
    for positions, features, max_offset in _iter_feature_occurrences(
        words.hashes(), feature_mask
    ):
        rows = words.text_of(positions)
        key_arrays.append(
            (rows << 32 | features)[positions + max_offset < words.bounds[rows + 1]]
        )
    keys = np.sort(np.concatenate(key_arrays))
    keys = keys[run_starts(keys)]
    return np.split(
        keys.astype(np.int32), np.searchsorted(keys, np.arange(1, len(texts)) << 32)
    )


def _iter_feature_occurrences(
    hashes: np.ndarray, feature_mask: np.ndarray | None
) -> Iterator[tuple]:
    for ngram_type, offsets in enumerate(NGRAM_OFFSETS):
        buckets = (hash_ngrams(hashes, offsets) >> np.uint64(64 - FEATURE_BITS)).view(
            np.int64
        )
        features = buckets + (ngram_type << FEATURE_BITS)
        positions = (
            np.arange(len(buckets))
            if feature_mask is None
            else np.flatnonzero(feature_mask[features])
        )
        yield positions, features[positions], offsets[-1]


@dataclass(frozen=True)
class _SpooledExamples(Sequence):
    """File-backed examples with delta-encoded feature indices, located by (offset, size, dtype)."""

    file: BinaryIO
    places: list[tuple[int, int, np.dtype]]

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, row: int) -> np.ndarray:
        offset, size, dtype = self.places[row]
        self.file.seek(offset)
        return np.frombuffer(self.file.read(size), dtype).cumsum(dtype=np.intp)


def _fit(
    batches: Iterator[pa.RecordBatch], learner: FtrlSettings
) -> Iterator[pa.RecordBatch]:
    """Train and yield the non-zero weights. Examples are sorted to make retries deterministic."""
    with tempfile.TemporaryFile() as file:
        rows = []
        for chunk in iter_chunks(batches, "text"):
            ids, labels = chunk["doc_id"].to_pylist(), chunk["toxic"].to_pylist()
            for doc_id, label, features in zip(
                ids, labels, extract_features(chunk["text"])
            ):
                deltas = np.diff(features, prepend=0)
                deltas = deltas.astype(np.min_scalar_type(deltas.max()))
                rows.append((doc_id, label, (file.tell(), deltas.nbytes, deltas.dtype)))
                file.write(deltas)
        rows.sort()
        examples = _SpooledExamples(file, [location for _, _, location in rows])
        weights = learner.fit(
            examples, np.array([label for _, label, _ in rows], np.int32)
        )
    features = np.flatnonzero(weights)
    yield pa.record_batch(
        {"feature": features, "weight": weights[features].astype(float)}
    )


def _score(effects: np.ndarray, has_effect: np.ndarray, texts: pa.Array) -> dict:
    margins = [
        effects[features].sum() for features in extract_features(texts, has_effect)
    ]
    return {"score": _sigmoid(np.array(margins))}


def _values(features: np.ndarray) -> np.ndarray:
    return np.array(
        [1, *[PAIR_FEATURE_VALUE] * (len(NGRAM_OFFSETS) - 1), 1], np.float32
    )[features >> FEATURE_BITS]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
