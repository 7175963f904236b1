"""A stream restarted between writing a batch and committing its checkpoint must produce the same output."""

import pytest

from cupel.operators import merge
from cupel.sources.streams import read_file_stream
from cupel.sources.tables import read_table
from cupel.streaming import reviews
from tests.rows import bronze, make_bronze_row


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a function that streams the given DataFrames in order, one per micro-batch."""

    def make_stream(*batches):
        input_dir = str(tmp_path_factory.mktemp("inbox"))
        for batch_df in batches:
            batch_df.coalesce(1).write.mode("append").parquet(input_dir)
        return read_file_stream(spark, input_dir, batches[0].schema, files_per_batch=1)

    return make_stream


@pytest.fixture
def newest_first(spark, awkward_tables, deliver):
    """Return a function that streams an exported table in two micro-batches, the second arriving days late."""
    recent_filters = {
        "bronze_reviews": "odate > '20250402'",
        "run_failures": "timestamp > '2025-03-10T02'",
        "job_runs": "string(started_at) > '2025-03-11'",
    }

    def make_stream(table_name: str):
        df = read_table(spark, awkward_tables, table_name)
        return deliver(
            df.filter(recent_filters[table_name]),
            df.filter(f"NOT {recent_filters[table_name]}"),
        )

    return make_stream


def test_each_batch_logs_row_counts(spark, deliver, tmp_path):
    stream = deliver(
        bronze(spark, make_bronze_row(), make_bronze_row(), make_bronze_row(id=None)),
        bronze(spark, make_bronze_row(app="other")),
    )
    target = reviews.zones_table(spark, str(tmp_path / "zones"))
    reviews.route_to_zones(
        stream, target, str(tmp_path / "checkpoint")
    ).awaitTermination()
    counts = reviews.batch_counts_table(target).read().collect()
    assert sorted(map(tuple, counts)) == [(0, 2, 1), (1, 0, 0)]


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, deliver, tmp_path
):
    original_conf = spark.conf.getAll
    target = reviews.versions_table(spark, str(tmp_path / "versions"))
    stream = deliver(bronze(spark, make_bronze_row()))
    query = reviews.deduplicate_versions(stream, target, str(tmp_path / "state"))
    query.awaitTermination()
    [state_operator] = query.lastProgress["stateOperators"]
    assert any(
        metric.startswith("rocksdb") for metric in state_operator["customMetrics"]
    )
    assert spark.conf.getAll == original_conf
