import numpy as np
import pytest

from cupel.llm import decontamination, queries
from cupel.llm.decontamination import find_leaks
from cupel.llm.simhash import (
    HammingIndex,
    cumulative_bit_counts,
    compute_window_fingerprints,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, frame, generate_text, words


def make_benchmark(spark, texts):
    return frame(spark, queries.TABLES["benchmark"], enumerate(texts))


def find_leaked_item_ids(spark, texts, items) -> list[list[int]]:
    rows = collect_rows(
        find_leaks(documents(spark, enumerate(texts)), make_benchmark(spark, items))
    )
    return [[leak["item_id"] for leak in row["leaks"]] for row in rows]


@pytest.mark.parametrize("size", [3, 233])
def test_window_fingerprints_match_naive_majority_vote(size):
    hashes = np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    votes = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
    expected = (
        (2 * votes > size).astype(np.uint64) << np.arange(64, dtype=np.uint64)
    ).sum(axis=1)
    assert (
        compute_window_fingerprints(cumulative_bit_counts(hashes), size) == expected
    ).all()


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(2)
    indexed = rng.integers(0, 2**64, 300, np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    probes = np.tile(indexed, 10) ^ noise
    actual = {
        pair
        for batch in HammingIndex(indexed, radius).neighbours(probes)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


def test_detects_verbatim_items_of_any_length_at_any_position(spark):
    items = [generate_text(n, n) for n in (4, 5, 14, 37, 59, 600)]
    filler = generate_text(0, 8180)
    texts = [
        text
        for i in items
        for text in (i, f"{filler} {i}", f"“{i.upper()}”,\n{filler}")
    ]
    assert find_leaked_item_ids(spark, texts, items) == [
        [n] for n in range(6) for _ in range(3)
    ]


def test_detects_most_edited_items(spark):
    items = [words(n, 20 + n % 40) for n in range(200)]
    edited = [
        [*item[: n % 20], "other", *item[n % 20 + 1 :]] for n, item in enumerate(items)
    ]
    texts = [
        " ".join([generate_text(1000, 30), *item, generate_text(2000, 30)])
        for item in edited
    ]
    leaked_ids = find_leaked_item_ids(spark, texts, map(" ".join, items))
    assert sum(ids == [n] for n, ids in enumerate(leaked_ids)) >= 190


def test_reordered_words_and_partial_overlaps_are_not_flagged(spark):
    instruction = generate_text(100, 22)
    items = [
        generate_text(1, 40),
        *(f"{instruction} {generate_text(n, 8)}" for n in range(200, 240)),
    ]
    first_half = " ".join(words(1, 40)[:18])
    second_half = " ".join(words(1, 40)[22:])
    shuffled = " ".join(sorted(words(1, 40)))
    texts = [shuffled, first_half, second_half, f"{instruction} {generate_text(7, 50)}"]
    assert find_leaked_item_ids(spark, texts, items) == [[]] * 4


def test_single_and_multi_pass_results_match_on_edge_case_rows(spark, monkeypatch):
    docs = corpus.with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "leaks", "earlier"
    )
    excerpt = " ".join(words(906, 30_000)[29_000:29_030])
    benchmark_df = make_benchmark(
        spark,
        [
            None,
            "",
            "word",
            *[generate_text(908, 40)] * 2,
            excerpt,
            generate_text(906, 20),
        ],
    )
    rows = collect_rows(find_leaks(docs, corpus.with_conflicting_columns(benchmark_df)))
    contaminated = (row for row in rows if row["contaminated"])
    actual = [
        (row["doc_id"], *(tuple(leak.values()) for leak in row["leaks"]))
        for row in contaminated
    ]
    assert actual == [
        (906, (5, 29_000, 1), (6, 0, 1)),
        (908, (3, 0, 1)),
        (908, (3, 0, 1)),
    ]
    assert len(rows) == len(EDGE_CASE_ROWS) and corpus.conflicting_columns_preserved(
        rows
    )
    monkeypatch.setattr(decontamination, "VARIANTS_PER_PASS", 1)
    assert_same_rows(find_leaks(docs, benchmark_df), rows)


def test_empty_tables(spark):
    assert find_leaked_item_ids(spark, [], [generate_text(1, 20)]) == []
    assert find_leaked_item_ids(spark, [generate_text(1, 20), None], []) == [[], []]


def test_detects_all_realistic_leaks_without_shuffle(spark, medium_tables):
    reference_sql = """
        SELECT doc_id, (
            SELECT count(*) FROM benchmark b WHERE contains(lower(d.text), lower(b.text))
        ) AS n_items
        FROM documents d"""
    leaks_df = queries.benchmark_leaks(spark, medium_tables)
    assert_same_rows(
        leaks_df.select("doc_id", "n_items"),
        corpus.run_corpus_sql(reference_sql, medium_tables),
    )
    plan = corpus.get_final_plan(leaks_df.filter("contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
