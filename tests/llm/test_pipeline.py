from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from cupel.llm.queries import TABLES
from cupel.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, frame, generate_text

BENCHMARK_ITEM = generate_text(5000, 30)
TOXIC_DOC_IDS = set(range(0, 300, 5))


def write_corpus_folder(spark, folder, **tables) -> str:
    for name, rows in tables.items():
        frame(spark, TABLES[name], rows).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def word_count(rows: list[dict]) -> int:
    return sum(len((row["text"] or "").encode().split()) for row in rows)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "snarl" is a synthetic stand-in for a toxic term.
    texts = {
        n: generate_text(n, 60) + " snarl" * 3 * (n in TOXIC_DOC_IDS)
        for n in range(300)
    }
    texts |= {
        301: texts[1],
        302: texts[2] + " more",
        303: f"{generate_text(303, 80)} {BENCHMARK_ITEM}",
    }
    rows = [
        *((n, text, f"source {n % 4}") for n, text in texts.items()),
        *EDGE_CASE_ROWS,
    ]
    labels = [(n, 1, int(n in TOXIC_DOC_IDS)) for n in range(200)]
    folder = write_corpus_folder(
        spark, tmp_path, labels=labels, benchmark=[(0, BENCHMARK_ITEM)]
    )
    docs = frame(
        spark, TABLES["documents"], ((*row[:2], None, row[2], 0) for row in rows)
    )
    docs = corpus.with_conflicting_columns(
        docs, "score", "predicted", "leaks", "class_id", "taken"
    )

    results = [collect_rows(docs)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(results[0][0])
        docs = materialize(stage(spark, docs, folder), name)
        results.append(collect_rows(docs))
    id_counts = [Counter(row["doc_id"] for row in result) for result in results]

    assert set(id_counts[0] - id_counts[1]) == TOXIC_DOC_IDS
    assert set(id_counts[1] - id_counts[2]) == {301, 302, 902, 903, 908, None}
    assert set(id_counts[2] - id_counts[3]) == {303}
    words_before, words_after = map(word_count, results[3:5])
    assert abs(words_after - 1.5 * words_before) <= 4 and set(id_counts[4]) <= set(
        id_counts[3]
    )
    assert all(row["n_chars"] == len(row["text"]) for row in results[4])
    assert id_counts[5] == id_counts[4] and {row["shard"] for row in results[5]} <= set(
        range(24)
    )
    assert corpus.conflicting_columns_preserved(results[5])


def test_shards_are_unchanged_by_executor_loss_after_every_write(spark, small_tables):
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_and_simulate_executor_loss(writer, path, **options):
        original_write(writer, path, **options)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        written_paths.append(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_simulate_executor_loss)
        recovered_rows = collect_rows(corpus_pipeline.run(spark, small_tables))
    assert recovered_rows and len(written_paths) > len(corpus_pipeline.STAGES)
    assert_same_rows(corpus_pipeline.run(spark, small_tables), recovered_rows)


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    folder = write_corpus_folder(spark, tmp_path, documents=[], labels=[], benchmark=[])
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.isEmpty() and result_df.columns[-3:] == ["size", "shard", "slot"]
