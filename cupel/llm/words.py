"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.batches import counts_to_offsets, concat_ranges

# Multipliers from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_NOT_PUNCTUATION = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_IS_UTF8_START_BYTE = bytes(not 0x80 <= byte < 0xC0 for byte in range(256))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"


class Hashes(NamedTuple):
    """Concatenated hashes for a batch of texts, with the hash count per text."""

    values: np.ndarray
    counts: np.ndarray


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch's UTF-8 `data`, with the word count per text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashed(self) -> Hashes:
        return Hashes(_hash_spans(self.data, self.starts, self.lengths), self.counts)

    def stems(self, sizes: Iterable[int]) -> Iterator[Hashes]:
        """For each size in characters, yield the prefixes of longer words, hashed like words."""
        char_offsets = np.flatnonzero(
            np.frombuffer(self.data.translate(_IS_UTF8_START_BYTE), bool)
        )
        start_chars = np.searchsorted(char_offsets, self.starts)
        offsets = counts_to_offsets(self.counts)
        for size in sizes:
            prefix_lengths = (
                char_offsets.take(start_chars + size, mode="clip") - self.starts
            )
            longer_words = np.flatnonzero(prefix_lengths < self.lengths)
            hashes = _hash_spans(
                self.data, self.starts[longer_words], prefix_lengths[longer_words]
            )
            yield Hashes(hashes, np.diff(np.searchsorted(longer_words, offsets)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of every sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_words(texts: pa.Array, keep_punctuation: bool) -> Hashes:
    """Hash each word produced by `split_words`."""
    return split_words(texts, keep_punctuation).hashed()


def split_words(texts: pa.Array, keep_punctuation: bool) -> WordSpans:
    """Split texts into lowercase words. `texts` must not contain nulls.

    With `keep_punctuation`, words are delimited by ASCII whitespace. Otherwise, a word is a
    sequence of Unicode letters and digits.
    """
    texts = pc.utf8_lower(texts)
    if not keep_punctuation:
        texts = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    data = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
    word_byte_table = _NOT_SPACE if keep_punctuation else _NOT_PUNCTUATION
    in_word = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return WordSpans(
        data, starts, lengths, np.diff(np.searchsorted(starts, text_starts))
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte blocks. Most words fit in a single block."""
    blocks = sliding_uint64_view(data)
    heads = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * _GOLDEN_GAMMA)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tails = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, span_ids, mix64(tails - offsets.astype(np.uint64) * _GOLDEN_GAMMA)
    )
    return hashes


def hash_ngrams(words: Hashes, shape: tuple[int, ...]) -> Hashes:
    """Hash every n-gram within each text. `shape` lists increasing word offsets starting at 0.

    For example, `(0, 1, 2)` gives trigrams and `(0, 2)` gives skip-bigrams.
    """
    max_offset = shape[-1]
    num_windows = max(len(words.values) - max_offset, 0)
    combined = np.full(num_windows, max_offset, np.uint64)
    for offset in shape:
        combined = (
            combined * _GOLDEN_GAMMA + words.values[offset : offset + num_windows]
        )
    counts = np.maximum(words.counts - max_offset, 0)
    return Hashes(
        mix64(combined[concat_ranges(counts_to_offsets(words.counts)[:-1], counts)]),
        counts,
    )


def shingles(words: Hashes, size: int) -> Hashes:
    """Hash each shingle of `size` words. Shorter or empty texts are padded to one shingle."""
    pad_counts = np.maximum(size - words.counts, 0)
    padded = np.insert(words.values, np.repeat(np.cumsum(words.counts), pad_counts), 0)
    return hash_ngrams(Hashes(padded, words.counts + pad_counts), tuple(range(size)))
