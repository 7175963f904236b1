from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import cliques, jaccard, minhash, queries
from cupel.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words


def make_borderline_texts() -> list[str]:
    """Generate near-threshold variants, a transitive chain, exact ties and shared boilerplate."""
    rng, texts = Random(4), []
    for _ in range(150):
        variant = words(1, 120)
        for _ in range(rng.randrange(4)):
            variant[rng.randrange(120)] = rng.choice(["edit", "EDIT", "change"])
        texts.append(" ".join(variant))
    texts += [
        " ".join(words(2, 400)[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts += [
        generate_text(seed, length) for seed in range(10, 30) for length in (43, 44, 54)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 25)}" for seed in range(100, 160)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_texts", [256, 8])
def test_jaccard_join_matches_brute_force(spark, monkeypatch, request, block_texts):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", block_texts)
    if block_texts == 8:
        request.getfixturevalue("everything_is_hot")
    docs = documents(spark, enumerate(make_borderline_texts()))
    expected = corpus.run_corpus_sql(
        queries.NEAR_DUPLICATE_CLASSES_SQL, {"documents": docs}
    )
    assert_same_rows(jaccard_join(docs).drop("text", "source"), expected)


def test_deduplication_keeps_first_document_of_each_brute_force_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 2)
    docs = documents(spark, enumerate(make_borderline_texts()))
    expected = corpus.run_corpus_sql(
        queries.NEAR_DUPLICATE_CLASSES_SQL, {"documents": docs}
    )
    retained_ids = [row.doc_id for row in drop_near_duplicates(docs).collect()]
    assert sorted(retained_ids) == sorted({row["class_id"] for row in expected})


@pytest.fixture
def fetched(monkeypatch) -> list[int]:
    """Record how many texts each exact verification call sends to comparison tiles."""
    counts, original_verified = [], jaccard._verified

    def count_and_verify(candidates_df, *args):
        counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    return counts


def test_deduplicating_large_cluster_bounds_text_fetches(spark, fetched):
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(1, 60)} ', id) AS text"
    )
    assert [row.doc_id for row in drop_near_duplicates(docs).collect()] == [0]
    assert sum(fetched) <= 30_000


def test_clique_links_are_counted_without_pairwise_comparison(spark, fetched):
    text_expr = f"concat('{generate_text(1, 60)} ', id DIV 2) AS text"
    joined_df = jaccard_join(spark.range(20_000).selectExpr("id AS doc_id", text_expr))
    assert joined_df.groupBy("class_id", "n_links").count().collect() == [
        (0, 19_999, 20_000)
    ]
    assert sum(fetched) == 0


def test_cliques_with_outliers_duplicates_and_empty_blocks_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 1)
    texts = [
        f"{generate_text(n % 6, 80)} {generate_text(100 + n, n // 3)}"
        for n in range(72)
    ]
    blanks = [None, *(" " * n for n in range(6))]
    docs = documents(spark, enumerate([*texts, *texts[::5], *blanks]))
    expected = corpus.run_corpus_sql(
        queries.NEAR_DUPLICATE_CLASSES_SQL, {"documents": docs}
    )
    assert_same_rows(jaccard_join(docs).drop("text", "source"), expected)


@pytest.mark.parametrize(
    "centre_of", [[generate_text(1, 120)], [generate_text(2, 150)], ["a", "b"], None]
)
def test_similarity_lower_bounds_hold_for_any_centre(centre_of):
    texts = make_borderline_texts()
    shingles = minhash.compute_shingles(pa.array(texts), 5)
    centre = cliques.majority_shingles(
        minhash.compute_shingles(pa.array(centre_of or texts), 5)
    )
    lower_bounds = cliques.similarity_lower_bounds(shingles, centre)
    pairs = np.triu_indices(len(texts), 1)
    assert (
        minhash.exact_similarities(shingles, *pairs)
        >= lower_bounds.take(pairs).min(axis=0)
    ).all()


def test_realistic_documents_match_brute_force(spark, medium_tables):
    expected = corpus.run_corpus_sql(queries.NEAR_DUPLICATE_CLASSES_SQL, medium_tables)
    assert_same_rows(queries.near_duplicate_classes(spark, medium_tables), expected)


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    long_near_duplicate = (1, generate_text(906, 29_000), "near")
    docs = corpus.with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, long_near_duplicate]), "class_id"
    )
    rows = collect_rows(jaccard_join(docs))
    blanks = [(doc_id, 901, 3) for doc_id in (901, 902, 903, None)]
    singletons = [(doc_id, doc_id, 0) for doc_id in (904, 905, 907, 908, None)]
    expected = [
        *blanks,
        *singletons,
        (1, 1, 1),
        (906, 1, 1),
        (908, 908, 1),
        (908, 908, 1),
    ]
    actual = [(row["doc_id"], row["class_id"], row["n_links"]) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduplicated = collect_rows(drop_near_duplicates(docs))
    assert sorted(row["doc_id"] or 0 for row in deduplicated) == [
        0,
        1,
        901,
        904,
        905,
        907,
        908,
        908,
    ]
    assert list(
        deduplicated[0]
    ) == docs.columns and corpus.conflicting_columns_preserved(rows + deduplicated)


def test_empty_table(spark):
    assert collect_rows(jaccard_join(documents(spark, []))) == []


def test_pruning_schedule_matches_posterior_probability():
    similarities = np.linspace(0, 1, 200_001)
    for hash_slice, min_matches in minhash.pruning_schedule(0.8, 1e-6):
        probabilities = []
        for matches in (min_matches - 1, min_matches):
            density = similarities**matches * (1 - similarities) ** (
                hash_slice.stop - matches
            )
            probabilities.append(density[similarities >= 0.8].sum() / density.sum())
        assert probabilities[0] < 1e-6 <= probabilities[1]


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    texts = [
        generate_text(seed, length) for seed in range(500) for length in (104, 84, 44)
    ]
    signatures = minhash.compute_signatures(
        minhash.compute_shingles(pa.array(texts), 5)
    )
    left_idx = np.arange(0, 1500, 3)
    schedule = minhash.pruning_schedule(0.8, 1e-6)
    match_rates = (signatures[left_idx] == signatures[left_idx + 1]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.var() == pytest.approx(0.8 * 0.2 / minhash.NUM_HASHES, rel=0.2)
    assert (
        len(
            minhash.filter_candidate_pairs(
                signatures, left_idx, left_idx + 1, schedule
            )[0]
        )
        == 500
    )
    assert (
        len(
            minhash.filter_candidate_pairs(
                signatures, left_idx, left_idx + 2, schedule
            )[0]
        )
        == 0
    )


def test_band_width_decreases_for_low_thresholds():
    assert [
        SimilarityConfig(threshold).banding()[0] for threshold in (1, 0.8, 0.5, 0.2)
    ] == [3, 3, 2, 1]
    with pytest.raises(ValueError):
        SimilarityConfig(0.01).banding()
