import re
from collections import Counter
from statistics import mean, variance

import pytest

from cupel.llm import mixing, queries
from cupel.llm.mixing import cyclic_weights, mix_sources, permute_index
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, frame, generate_text

WEIGHTS_SCHEMA = "source string, weight double"


def count_words(text: str | None) -> int:
    return len(re.findall(mixing.WORD_PATTERN, text or ""))


def compute_totals(rows: list[dict], value_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return +totals


def assert_meets_targets(usage: list[dict]) -> None:
    sampled_totals = compute_totals(usage, lambda row: row["taken"])
    assert all(
        abs(sampled_totals[row["source"]] - row["target"]) <= 0.5 for row in usage
    )
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in usage)
    assert all(
        row["taken"] >= row["size"]
        for row in usage
        if row["target"] >= row["source_size"]
    )


def test_permute_index_is_bijective_and_varies_by_key(spark):
    cases_df = spark.range(1, 40).selectExpr(
        "id * id AS n", "explode(array(1, 2)) AS key"
    )
    permutation = (
        f"transform(sequence(0, n - 1), i -> {permute_index('i', 'n', 'key')})"
    )
    permutations = [row[0] for row in cases_df.selectExpr(permutation).collect()]
    assert all(
        sorted(permutation) == list(range(len(permutation)))
        for permutation in permutations
    )
    assert sum(left == right for left, right in zip(*permutations[-2:])) < 10


def test_realistic_documents_meet_reference_targets(spark, medium_tables):
    usage_df = queries.source_mix(spark, medium_tables)
    assert_meets_targets(collect_rows(usage_df))
    expected = corpus.run_corpus_sql(queries.SOURCE_TARGETS_SQL, medium_tables)
    assert_same_rows(usage_df.drop("taken"), expected)


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    base_docs = documents(
        spark, EDGE_CASE_ROWS + [(5, generate_text(5, 300), "hot")] * 50
    )
    docs = corpus.with_conflicting_columns(base_docs, "size", "taken", "weight")
    mixture = queries.plan_training_mix(docs)
    usage = collect_rows(mixture.usage())
    mixed_rows = collect_rows(mixture.documents())
    assert_meets_targets(usage)
    expected = corpus.run_corpus_sql(
        queries.SOURCE_TARGETS_SQL, {"documents": base_docs}
    )
    targets_df = mixture.usage().selectExpr(
        "id AS doc_id", "size", "source_size", "target", "source"
    )
    assert_same_rows(targets_df, expected)
    planned_totals = compute_totals(usage, lambda row: row["taken"])
    assert (
        compute_totals(mixed_rows, lambda row: count_words(row["text"]))
        == planned_totals
    )
    assert list(mixed_rows[0]) == docs.columns and corpus.conflicting_columns_preserved(
        mixed_rows
    )
    assert_same_rows(usage, queries.plan_training_mix(docs.repartition(3)).usage())


def test_blocks_are_full_and_shard_counts_are_multinomial(spark):
    sources = ["a", "b", "unweighted"]
    texts = (
        " ".join(f"{n}:{position}" for position in range(n % 50)) for n in range(900)
    )
    docs = documents(spark, ((n, text, sources[n % 3]) for n, text in enumerate(texts)))
    weights_df = frame(spark, WEIGHTS_SCHEMA, [("a", 3.0), ("b", 1.0), ("absent", 9.0)])
    mixture = mix_sources(
        docs, weights_df, volume=0.4, block_words=4, blocks_per_shard=40
    )
    blocks = collect_rows(mixture.blocks())

    sampled_words = [word for block in blocks for word in block["text"].split()]
    assert len(sampled_words) == len(set(sampled_words)) == 0.4 * 22_050
    assert compute_totals(blocks, lambda block: block["size"]) == {"a": 6615, "b": 2205}
    assert sum(block["size"] != 4 for block in blocks) == 2
    counts = Counter(
        block["shard"] for block in blocks if block["source"] == "a"
    ).values()
    assert mean(counts) == pytest.approx(30, rel=0.05)
    assert variance(counts) == pytest.approx(30, rel=0.5)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_corpus_without_words_gives_empty_mixture(spark, rows):
    docs = documents(spark, rows)
    mixture = mix_sources(docs, cyclic_weights(docs, [1]))
    assert [(row.target, row.taken) for row in mixture.usage().collect()] == [
        (0, 0)
    ] * len(rows)
    assert mixture.documents().isEmpty()
