from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import fingerprints
from cupel.llm.fingerprints import (
    edit_distance,
    fingerprint,
    fingerprint_of,
    fingerprint_similarity,
    pair_similarity,
)
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def near(one: str, other: str) -> float:
    return pair_similarity(fingerprint_of(one.encode()), fingerprint_of(other.encode()))


@cache
def plain_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one) + len(other)
    if one[0] == other[0]:
        return plain_distance(one[1:], other[1:])
    return 1 + min(plain_distance(one[1:], other), plain_distance(one, other[1:]))


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_recursive_reference(one, other):
    assert edit_distance(one, other) == plain_distance(one, other)


@pytest.mark.parametrize("length", [20, 300, 50_000])
def test_similarity_decreases_with_fraction_changed(length):
    text = generate_text(1, length)
    other = generate_text(2, length)
    half = len(text) // 2
    assert near(text, text) == 1
    assert near(text, "A " + text) > 0.8
    assert 0.35 < near(text, text[:half] + other[:half]) < 0.75
    assert 0.35 < near(text, other[:half] + text[half:]) < 0.75
    assert near(text, other) == 0


def test_only_adjacent_block_sizes_are_compared():
    text = generate_text(1, 2000)
    assert (
        near(text, text[: len(text) // 2]) == near(text[: len(text) // 2], text) > 0.5
    )
    assert near(text, text[: len(text) // 5]) == 0


@pytest.mark.parametrize("unit", ["\x00", "ab", "one line\n", generate_text(3, 30)])
def test_repetitive_text_fingerprint_is_bounded_and_sensitive_to_suffix(unit):
    digest = fingerprint_of((unit * 5000).encode())
    assert len(digest) < 7 * fingerprints.BLOCKS_PER_TEXT
    assert digest != fingerprint_of((unit * 5000 + ".").encode())


def test_column_functions_match_python_functions_on_edge_case_rows(spark):
    docs = corpus.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    fingerprinted_df = docs.withColumn("print", fingerprint("text")).selectExpr(
        "*", "string(NULL) AS none"
    )
    similarity_cols = {
        "same": fingerprint_similarity("print", "print"),
        "unknown": fingerprint_similarity("print", "none"),
    }
    rows = collect_rows(fingerprinted_df.withColumns(similarity_cols))
    expected = [fingerprint_of((text or "").encode()) for _, text, _ in EDGE_CASE_ROWS]
    assert [row["print"] for row in rows] == expected
    assert {(row["same"], row["unknown"]) for row in rows} == {(1.0, None)}
    assert documents(spark, []).select(fingerprint("text")).isEmpty()
