import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.batches import bounded_slices
from cupel.llm.words import hash_ngrams, hash_words, shingles, split_words

TEXTS = st.lists(
    st.text("abAÉé7 \n\x00,—", max_size=40) | st.text("ab", min_size=7), min_size=1
)


def assert_hashes_one_to_one(hashes: np.ndarray, originals: list) -> None:
    pairs = set(zip(hashes.tolist(), originals, strict=True))
    assert len(pairs) == len(set(originals)) == len(set(hashes.tolist()))


@pytest.mark.parametrize(("punctuation", "word"), [(True, r"[^ \n]+"), (False, r"\w+")])
@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_words_match(punctuation, word, texts):
    expected = [re.findall(word, text.lower()) for text in texts]
    actual = hash_words(pa.array(texts), punctuation)
    assert actual.counts.tolist() == list(map(len, expected))
    assert_hashes_one_to_one(actual.values, sum(expected, []))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_ngrams_and_shingles_do_not_cross_document_boundaries(texts):
    word_lists = [re.findall(r"[^ \n]+", text.lower()) for text in texts]
    word_hashes = hash_words(pa.array(texts), True)
    assert_hashes_one_to_one(
        hash_ngrams(word_hashes, (0, 2)).values,
        [p for w in word_lists for p in zip(w, w[2:])],
    )
    trigrams = [
        tuple(w[i : i + 3]) for w in word_lists for i in range(max(len(w) - 2, 1))
    ]
    assert_hashes_one_to_one(shingles(word_hashes, 3).values, trigrams)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 12))
def test_stem_hash_matches_hash_of_word_prefix(texts, stem_length):
    prefix_texts = [
        " ".join(re.findall(rf"(\w{{{stem_length}}})\w+", text)) for text in texts
    ]
    [stems] = split_words(pa.array(texts), False).stems([stem_length])
    assert all(map(np.array_equal, stems, hash_words(pa.array(prefix_texts), False)))


def test_bounded_slices_cover_input_and_split_at_size_limit():
    slices = bounded_slices(np.array([3, 2, 9, 0, 5, 1]), 5)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]
