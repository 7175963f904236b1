"""Toxicity classifier using logistic regression trained with FTRL-proximal (McMahan et al., 2013).

Features are hashed unigrams, bigrams and skip-bigrams. Long words also emit their stems, so a form
unseen in training still shares weights with related forms. All weights except the bias are
non-negative, so padding a text with benign words cannot cancel out toxic ones.

Learning rates are per coordinate. L1 regularization leaves only a few hundred nonzero weights, so
the model is small enough to ship to every task. Training is data-parallel: each task fits one
partition of a bounded sample, and Spark averages the weights.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from cupel.functions.expressions import hash_bucket, aliased_columns, quote_identifier
from cupel.llm.batches import counts_to_segment_ids, make_text_udf, iter_text_chunks
from cupel.llm.words import hash_ngrams, split_words

# Words hash to the first 2 ** 21 coordinates and word pairs to the next 2 ** 21. The bias is last.
_HASH_BITS = 21
_PAIR_FEATURE_OFFSET = 1 << _HASH_BITS
_BIAS_INDEX = 2 << _HASH_BITS
_FEATURE_INDEX_BITS = _HASH_BITS + 2

_PAIR_SHAPES = ((0, 1), (0, 2))

# Stems are prefixes of this many characters, which avoids language-specific stemming rules.
_STEM_SIZES = (4, 6)

# Most pairs are rare and would overfit to individual documents if weighted the same as words.
_PAIR_VALUE = 0.3
_BIAS_VALUE = 0.1

# Added to the word count during normalization so that one word cannot dominate a very short text.
_LENGTH_PRIOR = 20


class FtrlParams(NamedTuple):
    """FTRL hyperparameters. Each learning rate is `alpha / (beta + sqrt(sum(gradient ** 2)))`."""

    alpha: float = 40.0
    beta: float = 0.05
    l1: float = 0.3
    l2: float = 0.0
    epochs: int = 5


class _SparseFeatures(NamedTuple):
    """A sparse matrix in CSR format, where row `i` spans `offsets[i]` to `offsets[i + 1]`."""

    coordinates: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Nonzero weights and their coordinates. The model size is bounded by the hash space."""

    coordinates: np.ndarray
    weights: np.ndarray

    @cached_property
    def _all_weights(self) -> np.ndarray:
        weights = np.zeros(_BIAS_INDEX + 1, np.float32)
        weights[self.coordinates] = self.weights
        return weights

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic. `texts` must not contain nulls."""
        coordinates, values, offsets = _extract_features(texts)
        logits = np.add.reduceat(self._all_weights[coordinates] * values, offsets[:-1])
        return pa.array(0.5 + 0.5 * np.tanh(logits / 2))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    rows_per_task: int = 10_000,
    params: FtrlParams = FtrlParams(),
    id_column: str = "doc_id",
    label: str = "toxic",
    text: str = "text",
) -> ToxicityModel:
    """Train a model on the full texts of up to `max_rows` labelled ids, sampled by hash.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids use the highest label and the
    first text in sort order. Null texts are treated as empty. With no training examples, the model
    has no weights and scores every text 0.5. Other columns are never read.
    """
    join_key = aliased_columns(id=quote_identifier(id_column))
    sample_df = (
        labels.select(
            *join_key, *aliased_columns(label=f"int({quote_identifier(label)})")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(*aliased_columns(label="max(label)"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    num_tasks = max(1, math.ceil(sample_df.count() / rows_per_task))

    def fit_partition(examples: pa.Table) -> pa.Table:
        return _fit(
            examples.sort_by([("draw", "ascending"), ("label", "ascending")]), params
        )

    avg_weights = (
        docs.select(*join_key, *aliased_columns(text=quote_identifier(text)))
        .join(broadcast(sample_df), "id")
        .groupBy("id", "label")
        .agg(*aliased_columns(text="min(text)"))
        .select(
            "text",
            "label",
            *aliased_columns(
                task=hash_bucket(["id"], num_tasks), draw="xxhash64(text)"
            ),
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(fit_partition, "coordinate bigint, weight float")
        .groupBy("coordinate")
        .agg(*aliased_columns(weight=f"float(sum(weight) / {num_tasks})"))
        .toArrow()
    )
    return ToxicityModel(
        avg_weights["coordinate"].to_numpy(), avg_weights["weight"].to_numpy()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    The score depends only on the text, which is never truncated. Null and empty texts are scored
    on the bias alone. Duplicate rows and null ids are preserved, and empty input produces empty
    output. Other columns pass through, but existing columns with the same name as an output column
    are overwritten.
    """
    score = make_text_udf(model.probabilities, "double")(quote_identifier(text))
    predicted = (col("score") >= threshold).cast("int")
    return docs.withColumn("score", score).withColumn("predicted", predicted)


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    """Build hashed features, using the square root of length-normalized term frequency."""
    spans = split_words(texts, keep_punctuation=False)
    words = spans.hashed()
    unigrams = [(0, hashes) for hashes in (words, *spans.stems(_STEM_SIZES))]
    pairs = [
        (_PAIR_FEATURE_OFFSET, hash_ngrams(words, shape)) for shape in _PAIR_SHAPES
    ]
    keys = [np.arange(len(texts)) << _FEATURE_INDEX_BITS | _BIAS_INDEX]
    for feature_offset, (hashes, counts) in unigrams + pairs:
        buckets = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        keys.append(
            counts_to_segment_ids(counts) << _FEATURE_INDEX_BITS
            | feature_offset
            | buckets
        )
    unique_keys, term_counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = unique_keys >> _FEATURE_INDEX_BITS
    coordinates = unique_keys & (1 << _FEATURE_INDEX_BITS) - 1
    values = np.sqrt(term_counts / (words.counts + _LENGTH_PRIOR)[rows])
    values *= np.where(coordinates < _PAIR_FEATURE_OFFSET, 1, _PAIR_VALUE)
    bias_positions = np.flatnonzero(coordinates == _BIAS_INDEX)
    values[bias_positions] = _BIAS_VALUE
    return _SparseFeatures(
        coordinates, values, np.concatenate([[0], bias_positions + 1])
    )


def _fit(examples: pa.Table, params: FtrlParams) -> pa.Table:
    """Train one example at a time, recomputing features each epoch to keep only texts in memory."""
    alpha, beta, l1, l2, epochs = params
    linear_terms, squared_grad_sums = np.zeros((2, _BIAS_INDEX + 1), np.float32)

    def compute_weights(linear: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        """Apply the proximal step to a set of coordinates. The last one must be the bias."""
        weights = (linear.clip(-l1, l1) - linear) / ((beta + grad_norm) / alpha + l2)
        np.maximum(weights[:-1], 0, out=weights[:-1])
        return weights

    def train_step(coordinates: np.ndarray, values: np.ndarray, label: int) -> None:
        linear = linear_terms[coordinates]
        squared_sum = squared_grad_sums[coordinates]
        grad_norm = np.sqrt(squared_sum)
        weights = compute_weights(linear, grad_norm)
        gradient = (0.5 + 0.5 * math.tanh(weights @ values / 2) - label) * values
        squared_grad_sums[coordinates] = squared_sum = squared_sum + gradient * gradient
        linear_terms[coordinates] = (
            linear + gradient - (np.sqrt(squared_sum) - grad_norm) / alpha * weights
        )

    for _ in range(epochs):
        labels = iter(examples["label"].to_pylist())
        for texts in (
            batch
            for chunk in examples["text"].chunks
            for batch in iter_text_chunks(chunk)
        ):
            coordinates, values, offsets = _extract_features(texts)
            for start, stop in zip(offsets, offsets[1:]):
                train_step(coordinates[start:stop], values[start:stop], next(labels))

    active = np.append(np.flatnonzero(linear_terms[:_BIAS_INDEX] < -l1), _BIAS_INDEX)
    weights = compute_weights(linear_terms[active], np.sqrt(squared_grad_sums[active]))
    return pa.table({"coordinate": active, "weight": weights}).filter(weights != 0)
