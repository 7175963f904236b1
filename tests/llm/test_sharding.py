from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cupel.llm import queries, sharding
from cupel.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def assert_valid_sharding(
    rows: list[dict], num_shards: int, tolerance: float = 0.001
) -> None:
    rows_by_shard = [
        [row for row in rows if row["shard"] == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    cumulative_sizes = list(
        accumulate(
            sum(row["size"] for row in shard_rows) for shard_rows in rows_by_shard
        )
    )
    max_error = max(
        tolerance * cumulative_sizes[-1] / num_shards,
        max(row["size"] for row in rows) / 2,
    )
    assert all(
        abs(size - cumulative_sizes[-1] * (n + 1) / num_shards) <= max_error
        for n, size in enumerate(cumulative_sizes)
    )


@pytest.mark.parametrize("tolerance", [0, 0.01])
def test_shard_boundaries_meet_tolerance_with_single_shuffle(spark, tolerance):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat(string(id), id % 7) AS text"
    )
    sharded_df = assign_shards(docs, 5, tolerance)
    assert_valid_sharding(collect_rows(sharded_df), 5, tolerance)
    plan = corpus.get_final_plan(sharded_df)
    assert plan.count("Exchange ") == 1 and "Python" not in plan


@pytest.mark.parametrize("hot_id", ["id", "7L", "bigint(NULL)"])
def test_shards_stay_balanced_under_duplicate_skew(spark, hot_id):
    docs = spark.range(6000).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id",
        "IF(id % 3 = 0, 'same', string(id)) AS text",
    )
    rows = collect_rows(assign_shards(docs, 12))
    assert_valid_sharding(rows, 12)
    assert Counter(row["text"] for row in rows)["same"] == 2000


def test_sharding_is_independent_of_partitioning_and_keeps_duplicates_adjacent(spark):
    docs = documents(spark, ((n, generate_text(n % 150, 9)) for n in range(300)))
    rows = collect_rows(assign_shards(docs, 4))
    assert_same_rows(rows, assign_shards(docs.repartition(5), 4))
    assert all(
        left["text"] == right["text"] for left, right in zip(rows[::2], rows[1::2])
    )


def test_all_edge_case_rows_are_assigned_to_shards(spark):
    docs = corpus.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "Shard")
    rows = collect_rows(assign_shards(docs, 24))
    assert_valid_sharding(rows, 24)
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert all(row["size"] == len((row["text"] or "").encode()) + 8 for row in rows)
    assert corpus.conflicting_columns_preserved(rows)
    assert collect_rows(assign_shards(documents(spark, []), 3)) == []


def test_multiple_tasks_write_one_shard_in_slot_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "BYTES_PER_TASK", 4000)
    docs = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    files = sorted(Path(tmp_path, "shards", "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) >= 7 and slots == list(range(len(slots)))


def test_realistic_documents(spark, medium_tables):
    rows = collect_rows(queries.document_shards(spark, medium_tables))
    assert_valid_sharding(rows, 24)
    reference_sql = "SELECT doc_id, strlen(text) + 8 AS size, crc32(text) AS text_crc32 FROM documents"
    expected = corpus.run_corpus_sql(reference_sql, medium_tables)
    assert_same_rows(
        ({name: row[name] for name in expected[0]} for row in rows), expected
    )
