"""Word tokenization and subword encoding with a pretrained byte-pair encoding (BPE) vocabulary."""

import base64
import os
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from cupel.llm.batches import bounded_slices, counts_to_offsets, concat_ranges

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Each distinct word is looked up and encoded once per chunk, so larger chunks save work.
WORD_PIECE_BYTES = 16 * 1024 * 1024

END_TOKEN = ""
"""End-of-text token. It cannot collide with a word because words are never empty."""

# Matches a word and its leading space. BPE merging takes quadratic time, so long words are split.
_CHUNK_PATTERN = " ?[^ ]{1,64}| "

_WORD_BATCH_SIZE = 1 << 16


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of a batch: `indexes` into `distinct`, and `counts` per text."""

    distinct: pa.Array
    indexes: np.ndarray
    counts: np.ndarray


class WordEncodings(NamedTuple):
    """Concatenated subword `ids` for a list of words, with the `offsets` of each word."""

    ids: np.ndarray
    offsets: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    """Split each text on ASCII whitespace, lowercase ASCII letters and append `END_TOKEN`."""
    token_lists = pc.ascii_split_whitespace(_append_end_token(texts))
    encoded = token_lists.flatten().dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        token_lists.value_lengths().to_numpy(),
    )


def _append_end_token(texts: pa.Array) -> pa.Array:
    trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(texts.cast(pa.string())))
    return pc.binary_join_element_wise(
        trimmed, END_TOKEN, pc.if_else(pc.equal(trimmed, ""), "", " ")
    )


class SubwordTokenizer:
    """BPE tokenizer backed by a tiktoken ranks file, with one extra final id for `END_TOKEN`.

    Defaults to `DEFAULT_RANKS_FILE` in the `TOKENIZER_DIR` directory. The file is read on the
    driver and serialized with the tasks, so executors do not need a local copy.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a file of tiktoken ranks, or set TOKENIZER_DIR")
        self._ranks = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        ).read_bytes()
        self.size = max(map(int, self._ranks.split()[1::2])) + 2
        self.id_type = np.min_scalar_type(self.size - 1)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_encoder"}

    @cached_property
    def _encoder(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The tiktoken encoder and the byte length of each subword, indexed by id."""
        fields = self._ranks.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        subword_lengths = np.zeros(self.size, np.int64)
        subword_lengths[list(ranks.values())] = list(map(len, ranks))
        encoder = tiktoken.Encoding(
            "words", pat_str=_CHUNK_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return encoder, subword_lengths

    def spell(self, words: pa.Array) -> WordEncodings:
        """Encode distinct words as subword ids in a single encoder call."""
        encoder, subword_lengths = self._encoder
        joined_words = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), " "
        )[0].as_py()
        ids = encoder.encode_to_numpy(" " + joined_words).astype(self.id_type)
        word_lengths = pc.binary_length(words).to_numpy()
        offsets = np.searchsorted(
            counts_to_offsets(subword_lengths[ids]), counts_to_offsets(word_lengths + 1)
        )
        ids[offsets[:-1][word_lengths == len(END_TOKEN)]] = self.size - 1
        return WordEncodings(ids[: offsets[-1]], offsets)

    def pack(
        self, tokens: Tokens, cache: WordEncodings, cache_indices: np.ndarray
    ) -> pa.Array:
        """Serialize each text's subword ids as the raw bytes of an `id_type` array.

        `cache_indices` holds each distinct token's index in `cache`, or -1 for a cache miss.
        """
        misses = np.flatnonzero(cache_indices < 0)
        new_encodings = self.spell(tokens.distinct.take(misses))
        ids = np.concatenate([cache.ids, new_encodings.ids])
        starts = cache.offsets[cache_indices]
        sizes = cache.offsets[cache_indices + 1] - cache.offsets[cache_indices]
        starts[misses] = new_encodings.offsets[:-1] + len(cache.ids)
        sizes[misses] = np.diff(new_encodings.offsets)
        spans = np.column_stack([starts, sizes]).astype(np.int32)

        packed = []
        word_offsets = counts_to_offsets(tokens.counts)
        for batch in bounded_slices(tokens.counts, _WORD_BATCH_SIZE):
            word_indices = tokens.indexes[
                word_offsets[batch.start] : word_offsets[batch.stop]
            ]
            starts, sizes = spans.take(word_indices, axis=0).T
            subword_ids = ids.take(concat_ranges(starts, sizes))
            text_offsets = counts_to_offsets(sizes)[
                counts_to_offsets(tokens.counts[batch])
            ]
            packed += [
                subword_ids[start:stop].tobytes()
                for start, stop in zip(text_offsets, text_offsets[1:])
            ]
        return pa.array(packed, pa.binary())


def unpack_token_ids(
    packed: pa.Array, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize `SubwordTokenizer.pack` output into concatenated ids and per-text id counts."""
    ids = np.frombuffer(b"".join(packed.to_pylist()), id_type)
    return ids, pc.binary_length(packed).to_numpy() // id_type.itemsize
