from pathlib import Path
from statistics import mean

import pytest

from cupel.llm import queries
from cupel.llm.toxicity import score_toxicity, train_toxicity
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, frame, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_example_text(doc_id: int) -> str:
    """Generate synthetic text. Every fourth has a toxic bigram whose words are benign alone."""
    phrase = (
        "grim snarl"
        if doc_id % 4 == 0
        else ["snarl", "grim", "snarl ba ke grim"][doc_id % 3]
    )
    return f"{generate_text(doc_id, 15)} {phrase} {generate_text(doc_id + 10_000, 15)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [*((n, make_example_text(n)) for n in range(600)), *EDGE_CASE_ROWS]
    )
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (901, 0),
        (907, 0),
        (908, 0),
        (5000, 1),
    ]
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n % 4 == 0)) for n in range(600)), *edge_case_labels],
    )
    conflicting_dfs = corpus.with_conflicting_columns(
        docs
    ), corpus.with_conflicting_columns(labels, "text")
    return train_toxicity(*conflicting_dfs, rows_per_task=400)


def test_sparse_model_classifies_unseen_texts_by_bigram(spark, model):
    unseen_docs = documents(
        spark, ((n, make_example_text(n)) for n in range(1000, 1400))
    )
    rows = collect_rows(score_toxicity(unseen_docs, model))
    assert mean(row["predicted"] == (row["doc_id"] % 4 == 0) for row in rows) >= 0.97
    assert 0 < len(model.weights) < 500


def test_detects_toxicity_at_end_of_long_text_ignoring_case_and_punctuation(
    spark, model
):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 20_000)),
            (2, generate_text(1, 20_000) + " GRIM—snarl!" * 900),
        ],
    )
    assert [row["predicted"] for row in collect_rows(score_toxicity(docs, model))] == [
        0,
        1,
    ]


def test_only_intercept_has_negative_weight(model):
    assert model.coordinates[model.weights < 0].tolist() == [model.coordinates.max()]


def test_detects_unseen_inflections_of_toxic_word(spark):
    def make_inflected_text(doc_id: int) -> str:
        """Generate synthetic text containing a toxic or benign stem with a unique suffix."""
        word = f"{'snarlig' if doc_id % 4 == 0 else 'mellow'}{doc_id}"
        return (
            f"{generate_text(doc_id, 15)} {word} {generate_text(doc_id + 10_000, 15)}"
        )

    docs = documents(spark, ((n, make_inflected_text(n)) for n in range(400)))
    labels = frame(spark, LABELS_SCHEMA, ((n, int(n % 4 == 0)) for n in range(200)))
    rows = collect_rows(
        score_toxicity(docs.filter("doc_id >= 200"), train_toxicity(docs, labels))
    )
    assert all(row["predicted"] == (row["doc_id"] % 4 == 0) for row in rows)


def test_scores_all_edge_case_rows(spark, model):
    docs = corpus.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "score")
    rows = collect_rows(score_toxicity(docs, model))
    assert [row["doc_id"] for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    assert rows[0]["score"] == rows[1]["score"] == rows[2]["score"]
    assert corpus.conflicting_columns_preserved(rows)
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_untrained_model_scores_one_half(spark):
    untrained_model = train_toxicity(
        documents(spark, []), frame(spark, LABELS_SCHEMA, [])
    )
    [row] = collect_rows(
        score_toxicity(documents(spark, [(1, "text")]), untrained_model)
    )
    assert (row["score"], row["predicted"]) == (0.5, 0)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = documents(spark, ((n, make_example_text(n)) for n in range(100)))
    held_out_labels = docs.filter(queries.TOXICITY_HELD_OUT).selectExpr(
        "doc_id", "1 AS toxic"
    )
    held_out_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert len(queries.fit_corpus_toxicity_model(docs, str(tmp_path)).weights) == 0


def test_held_out_accuracy_on_realistic_documents(spark, medium_tables):
    tables_dir = str(Path(medium_tables).with_name("sf0.1"))
    labels = queries.read_corpus_table(spark, tables_dir, "labels")
    rows = collect_rows(
        queries.toxicity_scores(spark, tables_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert mean(row["predicted"] for row in rows if row["toxic"]) >= 0.9
    assert mean(row["predicted"] for row in rows if not row["toxic"]) <= 0.005
