"""Sliding-window SimHash fingerprints and an index for exact Hamming distance search."""

from collections.abc import Iterator

import numpy as np

from cupel.llm.batches import counts_to_segment_ids

# Each bit position has a one-byte counter, which limits the window size.
MAX_WINDOW = 255

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 20


def cumulative_bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Return prefix sums for each bit position of the hashes, packed eight counters per uint64.

    Counters overflow into each other, but this cancels out when subtracting two nearby prefixes.
    """
    prefix_sums = np.zeros((len(hashes) + 1, 8), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    np.cumsum(bits, axis=0, out=prefix_sums[1:])
    return prefix_sums


def compute_window_fingerprints(
    prefix_sums: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the bitwise majority of each window of `window_size` hashes (at most `MAX_WINDOW`)."""
    counts = (prefix_sums[window_size:] - prefix_sums[:-window_size]).view(np.uint8)
    return np.packbits(counts.ravel() > window_size // 2).view(np.uint64)


class HammingIndex:
    """Exact neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within `radius` bits differ by at most `radius // 4` bits in at least one of
    their four blocks, so each fingerprint is indexed under all such variants of each block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius, self._tables = radius, []
        flip_masks = block_flip_masks(radius)
        for block in _split_into_blocks(fingerprints):
            variants = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(variants, minlength=_BLOCK_VALUES)
            buckets = np.column_stack([counts, np.cumsum(counts)]).astype(np.int32)
            entries = (np.argsort(variants, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append((buckets, entries, fingerprints[entries]))

    def neighbours(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query index, entry index) pairs within the radius. Pairs may repeat."""
        for block, table in zip(_split_into_blocks(queries), self._tables):
            yield from self._probe(table, block, queries, first=0)

    def _probe(
        self, table: tuple, block: np.ndarray, queries: np.ndarray, first: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare each query with its bucket, halving the batch if it has too many candidates."""
        buckets, entries, fingerprints = table
        counts, bucket_ends = buckets.take(block, axis=0).T
        candidate_ends = np.cumsum(counts)
        if len(queries) > 1 and candidate_ends[-1] > _CANDIDATE_BATCH_SIZE:
            mid = len(queries) // 2
            yield from self._probe(table, block[:mid], queries[:mid], first)
            yield from self._probe(table, block[mid:], queries[mid:], first + mid)
            return
        query_indices = counts_to_segment_ids(counts)
        positions = (bucket_ends - candidate_ends).take(query_indices) + np.arange(
            len(query_indices)
        )
        distances = np.bitwise_count(
            queries.take(query_indices) ^ fingerprints.take(positions)
        )
        if len(matches := np.flatnonzero(distances <= self._radius)):
            yield query_indices[matches] + first, entries[positions[matches]]


def block_flip_masks(radius: int) -> np.ndarray:
    """Return the XOR masks for all block variants stored by a `HammingIndex` with this radius."""
    values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
