"""MinHash signatures of word shingles, Bayesian candidate pruning, and exact Jaccard similarity."""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa

from cupel.llm.batches import counts_to_offsets, counts_to_segment_ids
from cupel.llm.words import Hashes, hash_words, mix64, shingles

# Number of MinHash values per signature. Each is truncated to 16 bits.
NUM_HASHES = 144
BYTES_PER_HASH = 2

_HASHES_PER_ROUND = 16
_COLUMNS_PER_CHUNK = 4096

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def compute_shingles(texts: pa.Array, shingle_size: int) -> Hashes:
    """Hash shingles of lowercased, whitespace-delimited words. Null is treated as empty text."""
    return shingles(
        hash_words(texts.fill_null(""), keep_punctuation=True), shingle_size
    )


def compute_signatures(shingle_hashes: Hashes) -> np.ndarray:
    """Return one signature row per text. The match rate of two rows estimates Jaccard similarity."""
    values = shingle_hashes.values.astype(np.uint32)
    starts = counts_to_offsets(shingle_hashes.counts)[:-1]
    min_hashes = [
        np.minimum.reduceat(values * multiplier, starts) for multiplier in _MULTIPLIERS
    ]
    return np.stack(min_hashes, axis=1).astype(np.uint16)


def binomial_lower_bound(trials: int, probability: float, tolerance: float) -> int:
    """Return the largest k with P(X < k) < `tolerance`, for X ~ Binomial(trials, probability)."""
    pmf = (
        math.comb(trials, count)
        * probability**count
        * (1 - probability) ** (trials - count)
        for count in range(trials)
    )
    return sum(cdf < tolerance for cdf in accumulate(pmf))


def pruning_schedule(threshold: float, tolerance: float) -> list[tuple[slice, int]]:
    """Return each round's signature slice and the cumulative matches a pair needs to pass it.

    Under a uniform prior, the posterior similarity after m matches in n positions is
    Beta(m + 1, n - m + 1). The probability that it reaches the threshold equals P(X <= m) for
    X ~ Binomial(n + 1, threshold) (Satuluri and Parthasarathy, 2012).
    """
    return [
        (
            slice(n - _HASHES_PER_ROUND, n),
            min(n, binomial_lower_bound(n + 1, threshold, tolerance)),
        )
        for n in range(_HASHES_PER_ROUND, NUM_HASHES + 1, _HASHES_PER_ROUND)
    ]


def filter_candidate_pairs(
    signatures: np.ndarray,
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    schedule: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of row indices into `signatures` that pass every pruning round."""
    matches = np.zeros(len(left_ids), np.int64)
    for positions, min_matches in schedule:
        values = np.ascontiguousarray(signatures[:, positions])
        matches += (
            values.take(left_ids, axis=0) == values.take(right_ids, axis=0)
        ).sum(axis=1)
        keep_mask = matches >= min_matches
        left_ids = left_ids[keep_mask]
        right_ids = right_ids[keep_mask]
        matches = matches[keep_mask]
    return left_ids, right_ids


def build_incidence(
    shingle_hashes: Hashes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles and the sorted, distinct (shingle index, text index) pairs."""
    unique_shingles, columns = np.unique(shingle_hashes.values, return_inverse=True)
    num_texts = len(shingle_hashes.counts)
    flat_indices = np.sort(
        columns * num_texts + counts_to_segment_ids(shingle_hashes.counts)
    )
    return unique_shingles, *np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], num_texts
    )


def exact_similarities(
    shingle_hashes: Hashes, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Compute Jaccard similarity for pairs of distinct text indices via binary matrix products."""
    _, columns, rows = build_incidence(shingle_hashes)
    num_texts = len(shingle_hashes.counts)
    sizes = np.bincount(rows, minlength=num_texts)

    # Drop shingles that occur in only one text, since they can't be in any intersection.
    is_shared = np.bincount(columns) > 1
    keep_mask = is_shared[columns]
    rows = rows[keep_mask]
    columns = (np.cumsum(is_shared) - 1)[columns[keep_mask]]
    unique_left, left_inverse = np.unique(left_ids, return_inverse=True)
    unique_right, right_inverse = np.unique(right_ids, return_inverse=True)
    overlaps = np.zeros((len(unique_left), len(unique_right)))
    num_columns = is_shared.sum()
    for start in range(0, num_columns, _COLUMNS_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK]))
        incidence = np.zeros(
            (num_texts, min(num_columns - start, _COLUMNS_PER_CHUNK)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence[unique_left] @ incidence[unique_right].T
    intersection_sizes = overlaps[left_inverse, right_inverse]
    return intersection_sizes / (
        sizes[left_ids] + sizes[right_ids] - intersection_sizes
    )
