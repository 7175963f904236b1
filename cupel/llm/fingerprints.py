"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A chunk ends wherever the rolling hash of the last eight bytes is zero modulo the block size, and
each chunk contributes one character to the signature. An edit therefore changes only the characters
of the affected chunks. The format is `block size:signature:coarse signature:checksum`. The coarse
signature uses twice the block size, so texts with adjacent block sizes can be compared.
"""

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cupel.llm.batches import make_text_udf
from cupel.llm.words import sliding_uint64_view, mix64

# The block size is the smallest power of two at which a text has at most this many blocks.
BLOCKS_PER_TEXT = 128

# Unrelated signatures share single characters by chance, but rarely a substring this long.
MIN_COMMON_SUBSTRING_LENGTH = 7

_ALPHABET = np.frombuffer(f"{string.ascii_letters}{string.digits}+/".encode(), np.uint8)


def fingerprint(text: Column | str) -> Column:
    """Compute a fingerprint of each full text, typically 150 characters and at most about 800.

    The result depends only on the text, so identical texts and duplicate rows get identical
    fingerprints. Null is treated as an empty string.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(fingerprint_of, texts.cast(pa.large_binary()).to_pylist()), pa.string()
        )

    return make_text_udf(fingerprint_batch, "string")(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score the similarity of two fingerprints from 0 to 1 using their signatures' edit distance.

    Identical fingerprints score 1. The score is 0 if they share no block size, or no sufficiently
    long substring at a shared block size. Returns null if either input is null.
    """

    def score_pairs(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            (None if None in pair else pair_similarity(*pair) for pair in pairs),
            "float64",
        )

    return arrow_udf(score_pairs, "double")(left, right)


def fingerprint_of(data: bytes) -> str:
    """Compute the `fingerprint` of a single UTF-8 encoded text."""
    block_size = 1 << (max(len(data) - 1, 0) // BLOCKS_PER_TEXT).bit_length()
    rolling_hashes = mix64(np.array(sliding_uint64_view(bytes(7) + data)))
    triggers = np.flatnonzero(rolling_hashes & np.uint64(block_size - 1) == 0)
    coarse_triggers = triggers[rolling_hashes[triggers] & np.uint64(block_size) == 0]
    signatures = _signature(rolling_hashes, triggers, block_size), _signature(
        rolling_hashes, coarse_triggers, 2 * block_size
    )
    return ":".join([str(block_size), *signatures, f"{zlib.crc32(data):08x}"])


def _signature(
    rolling_hashes: np.ndarray, triggers: np.ndarray, block_size: int
) -> str:
    """Build a signature, skipping closely spaced triggers so repetitive text can't inflate it."""
    boundaries = triggers[
        triggers - np.concatenate([[-1], triggers[:-1]]) >= block_size // 4
    ]
    starts = np.concatenate([[0], boundaries + 1])
    chunk_hashes = np.add.reduceat(rolling_hashes, starts[starts < len(rolling_hashes)])
    return _ALPHABET[chunk_hashes >> np.uint64(58)].tobytes().decode()


def pair_similarity(left: str, right: str) -> float:
    """Compute `fingerprint_similarity` for a single pair of fingerprints."""
    if left == right:
        return 1.0
    left_by_size = _signatures_by_block_size(left)
    right_by_size = _signatures_by_block_size(right)
    signature_pairs = (
        (left_by_size[size], right_by_size[size])
        for size in left_by_size.keys() & right_by_size.keys()
    )
    return max(
        (
            1 - edit_distance(a, b) / (len(a) + len(b))
            for a, b in signature_pairs
            if _has_common_substring(a, b)
        ),
        default=0.0,
    )


def _signatures_by_block_size(fingerprint_str: str) -> dict[int, str]:
    block_size, signature, coarse_signature, _ = fingerprint_str.split(":")
    return {int(block_size): signature, 2 * int(block_size): coarse_signature}


def _has_common_substring(left: str, right: str) -> bool:
    starts = range(len(left) - MIN_COMMON_SUBSTRING_LENGTH + 1)
    return any(
        left[start : start + MIN_COMMON_SUBSTRING_LENGTH] in right for start in starts
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion edit distance using a bit-parallel LCS algorithm."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for character in right:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
    lcs_length = len(left) - (unmatched & full_mask).bit_count()
    return len(left) + len(right) - 2 * lcs_length
