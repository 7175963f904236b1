"""A small causal self-attention language model over subword ids, in NumPy.

Texts are processed in sliding windows of `WINDOW` tokens that advance by `STRIDE`. Each window
predicts only its last `STRIDE` tokens, so every token is scored once with more than `STRIDE` tokens
of context.

A single attention head with a learned relative position bias produces a context vector. That vector
and the latest token determine the mixture weights of a few latent classes, each a distribution over
the vocabulary. The result is an exact distribution whose cost is independent of vocabulary size.
Network weights are trained with Adagrad, and the classes with online expectation maximization.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cupel.llm.batches import counts_to_offsets, concat_ranges

STRIDE = 8
WINDOW = 2 * STRIDE
TOKENS_PER_STEP = 1024 * STRIDE

# Uniform smoothing weight for each class, so that unseen ids have nonzero probability.
_SMOOTHING = 1e-4

# Exponents are clipped to this magnitude to keep every softmax finite and positive in float32.
_MAX_EXPONENT = 25

# Doubling a float32 adds 2 ** 23 to its bit pattern interpreted as an integer.
_BITS_OF_ONE = 127 * 2**23
_BITS_PER_EXPONENT = 2**23 / math.log(2)

# Query position minus key position within a window; negative for future positions.
_DISTANCE = np.arange(STRIDE, WINDOW)[:, None] - np.arange(WINDOW)
_IS_VISIBLE = _DISTANCE >= 0

_PROJECTIONS = ("query", "from_latest", "from_context")

Weights = dict[str, np.ndarray]
"""Weight matrices by name. `embedding` and `counts` have one row per id; the last id is EOS."""


class _ForwardPass(NamedTuple):
    """Activations from a forward pass, per window or per predicted token.

    The softmax weights in `attention` and `classes`, and therefore `joint`, are unnormalized: it
    is cheaper to normalize the smaller arrays derived from them.
    """

    windows: np.ndarray
    keys: np.ndarray
    latest: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_sums: np.ndarray
    context: np.ndarray
    classes: np.ndarray
    joint: np.ndarray


def initialize_weights(
    ids: int, embedding_dim: int, num_classes: int, seed: int
) -> Weights:
    """Return random weights with uniform class distributions, so all ids are equally likely."""
    rng = np.random.default_rng(seed)

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    return {
        "embedding": sample_normal(0.5, ids, embedding_dim),
        "query": sample_normal(0.1, embedding_dim, embedding_dim),
        "distance": np.zeros((WINDOW, 1), np.float32),
        "from_latest": sample_normal(
            2 * embedding_dim**-0.5, embedding_dim, num_classes
        ),
        "from_context": sample_normal(
            2 * embedding_dim**-0.5, embedding_dim, num_classes
        ),
        "counts": np.full((ids, num_classes), 1 / ids, np.float32),
    }


class Network:
    """The model with fixed weights, used for inference."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self._totals = weights["counts"].sum(axis=0, dtype=np.float64)

    def log10_probabilities(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given its context. `counts` holds text lengths."""
        probabilities = []
        for tokens, target_mask in self._steps(ids, counts):
            outputs = self._forward(tokens)
            probabilities.append(
                (_row_sums(outputs.joint) / _row_sums(outputs.classes))[target_mask]
            )
        return np.log10(np.concatenate(probabilities))

    def _steps(
        self, ids: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield overlapping token batches, each with a mask of its non-padding targets.

        EOS ids pad each text to a multiple of `STRIDE` and fill the window before its first token,
        so no window attends across texts.
        """
        left_padding = STRIDE + 1
        offsets = counts_to_offsets(-(-(counts + left_padding) // STRIDE) * STRIDE)
        positions = concat_ranges(offsets[:-1] + left_padding, counts)
        stream = np.full(offsets[-1] + 1, len(self.weights["embedding"]) - 1, ids.dtype)
        target_mask = np.zeros(len(stream), bool)
        stream[positions], target_mask[positions] = ids, True
        for start in range(left_padding, len(stream), TOKENS_PER_STEP):
            stop = start + TOKENS_PER_STEP
            yield stream[start - left_padding : stop], target_mask[start:stop]

    def _forward(self, tokens: np.ndarray) -> _ForwardPass:
        weights = self.weights
        embedded = weights["embedding"].take(tokens[:-1], axis=0)
        windows = _sliding_windows(embedded)
        latest = embedded[STRIDE:]
        queries = (latest @ weights["query"]).reshape(len(windows), STRIDE, -1)
        # Small matrix products are faster on a column-major copy than on a transposed view.
        keys = _sliding_windows(np.asfortranarray(embedded)).mT

        attention = _fast_exp(queries @ keys)
        attention *= np.exp(weights["distance"][_DISTANCE, 0]) * _IS_VISIBLE
        attention_sums = _row_sums(attention.reshape(-1, WINDOW), latest.shape[1])
        context = (attention @ windows).reshape(latest.shape)
        context /= attention_sums

        logits = _blocked_matmul(latest, weights["from_latest"])
        logits += _blocked_matmul(context, weights["from_context"])
        classes = _fast_exp(logits)
        joint = weights["counts"].take(tokens[STRIDE + 1 :], axis=0)
        by_window = joint.reshape(len(windows), -1)
        by_window *= np.tile((1 - _SMOOTHING) / self._totals, STRIDE).astype(
            joint.dtype
        )
        joint += _SMOOTHING / len(weights["counts"])
        joint *= classes
        return _ForwardPass(
            windows,
            keys,
            latest,
            queries,
            attention,
            attention_sums,
            context,
            classes,
            joint,
        )


class LocalTrainer(Network):
    """A task-local copy of the model, updated at every training step.

    `age` is the number of steps the weights have been trained for. Expected counts from later
    steps are weighted more heavily, which discounts poor early estimates of the classes.
    """

    def __init__(self, weights: Weights, rate: float, age: int):
        super().__init__({name: matrix.copy() for name, matrix in weights.items()})
        self.age = age
        self.uses = np.zeros(len(weights["embedding"]), np.int64)
        self._rate = rate
        self._squares = {name: np.ones_like(matrix) for name, matrix in weights.items()}

    def learn(self, ids: np.ndarray, counts: np.ndarray) -> None:
        """Run one training pass over the given texts."""
        for tokens, target_mask in self._steps(ids, counts):
            gradients, posteriors = self.gradients(tokens, target_mask)
            unique_ids, id_counts, d_embedding = _sum_by_id(
                tokens[:-1], gradients.pop("embedding")
            )
            self.uses[unique_ids] += id_counts
            self._ascend("embedding", unique_ids, d_embedding)
            for name, gradient in gradients.items():
                self._ascend(name, np.arange(len(gradient)), gradient)

            self.age += 1
            unique_ids, _, expected_counts = _sum_by_id(
                tokens[STRIDE + 1 :], posteriors
            )
            expected_counts *= float(self.age) ** 2
            _scatter_add(self.weights["counts"], unique_ids, expected_counts)
            self._totals += (
                np.ones(len(expected_counts), expected_counts.dtype) @ expected_counts
            )

    def gradients(
        self, tokens: np.ndarray, target_mask: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return one step's log-likelihood gradients and each target token's class posteriors.

        The embedding gradient has one row per input token.
        """
        outputs = self._forward(tokens)
        transposed = {name: self.weights[name].T.copy() for name in _PROJECTIONS}
        posteriors = _normalize_rows(outputs.joint)
        d_logits = posteriors - _normalize_rows(outputs.classes)
        padding = np.flatnonzero(~target_mask)
        posteriors[padding] = d_logits[padding] = 0

        d_context = _blocked_matmul(d_logits, transposed["from_context"])
        d_context /= outputs.attention_sums
        mean = _row_sums(d_context * outputs.context, WINDOW).reshape(
            outputs.attention.shape
        )
        d_context = d_context.reshape(outputs.queries.shape)
        d_scores = d_context @ outputs.keys
        d_scores -= mean
        d_scores *= outputs.attention
        d_queries = (d_scores @ outputs.windows).reshape(outputs.latest.shape)
        d_windows = outputs.attention.mT @ d_context + d_scores.mT @ outputs.queries

        d_latest = (
            _blocked_matmul(d_logits, transposed["from_latest"])
            + d_queries @ transposed["query"]
        )
        d_strides = np.zeros(
            (len(d_windows) + 1, *d_context.shape[1:]), d_windows.dtype
        )
        d_strides[1:] = d_windows[:, STRIDE:] + d_latest.reshape(d_context.shape)
        d_strides[:-1] += d_windows[:, :STRIDE]
        d_position_bias = d_scores.sum(axis=0)[_IS_VISIBLE]
        gradients = {
            "embedding": d_strides.reshape(len(tokens) - 1, -1),
            "query": outputs.latest.T @ d_queries,
            "distance": np.bincount(_DISTANCE[_IS_VISIBLE], d_position_bias)[:, None],
            "from_latest": outputs.latest.T @ d_logits,
            "from_context": outputs.context.T @ d_logits,
        }
        return gradients, posteriors

    def _ascend(self, name: str, rows: np.ndarray, gradient: np.ndarray) -> None:
        sum_of_squares = _scatter_add(self._squares[name], rows, gradient * gradient)
        _scatter_add(
            self.weights[name], rows, self._rate * gradient / np.sqrt(sum_of_squares)
        )


def _sliding_windows(rows: np.ndarray) -> np.ndarray:
    """Return a strided view of the rows as overlapping windows."""
    shape = len(rows) // STRIDE - 1, WINDOW, rows.shape[1]
    return np.ndarray(
        shape, rows.dtype, rows, strides=(STRIDE * rows.strides[0], *rows.strides)
    )


def _scatter_add(
    matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> np.ndarray:
    matrix[rows] = sums = matrix.take(rows, axis=0) + updates
    return sums


def _fast_exp(values: np.ndarray) -> np.ndarray:
    """Return unnormalized softmax weights, overwriting `values` in the process.

    For float32, the scaled exponent is reinterpreted as float bits (Schraudolph, 1999), which is
    four times faster and overestimates by at most 6%. The weights are later normalized by their
    own sum, so probabilities still sum to 1.
    """
    values.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=values)
    if values.dtype != np.float32:
        return np.exp(values)
    values *= _BITS_PER_EXPONENT
    values += _BITS_OF_ONE
    return values.astype(np.int32).view(np.float32)


def _blocked_matmul(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Compute `rows @ factor` in blocks that BLAS can multiply without copying.

    The number of rows must be a multiple of `STRIDE`.
    """
    blocks = rows.reshape(STRIDE, -1, rows.shape[1])
    return (blocks @ factor).reshape(len(rows), *factor.shape[1:])


def _row_sums(values: np.ndarray, *copies: int) -> np.ndarray:
    """Return each row's sum, optionally repeated across `copies` columns.

    Uses a matrix product because NumPy is slow to sum and broadcast over many short rows.
    """
    return _blocked_matmul(values, np.ones((values.shape[1], *copies), values.dtype))


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    """Normalize each row in place so that it sums to 1."""
    values /= _row_sums(values, values.shape[1])
    return values


def _sum_by_id(
    ids: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group `rows` by id and return the distinct ids, their counts and their sums."""
    order = np.argsort(ids, kind="stable")
    sorted_ids = ids.take(order)
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_ids[1:] != sorted_ids[:-1], [True]])
    )
    # Viewing column pairs as complex numbers sums two columns per pass.
    packed_dtype = (
        rows.dtype if rows.shape[1] % 2 else np.promote_types(rows.dtype, np.complex64)
    )
    sums = np.add.reduceat(
        rows.take(order, axis=0).view(packed_dtype), starts[:-1]
    ).view(rows.dtype)
    return sorted_ids[starts[:-1]].astype(np.intp), np.diff(starts), sums
