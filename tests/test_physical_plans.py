"""Check physical plan properties that cannot be verified from query results alone."""

import re
from collections import Counter
from itertools import takewhile

import pytest
from cupel.plans import fleet, history, insights, quality, steps
from cupel.sources.tables import read_table
from tests.rows import silver


@pytest.fixture
def executed_plan(settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.maxMetadataStringLength": "999"})

    def execute_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.fixture
def scans(spark, settings):
    """Return a function counting file scans per path in all final plans since the test began."""
    settings({"spark.sql.maxMetadataStringLength": "999"})
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_execution_ids_desc():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next().executionId()

    spark.range(1).collect()
    baseline_id = next(iter_execution_ids_desc())

    def count_scans() -> Counter:
        scan_counts = Counter()
        for execution_id in takewhile(
            lambda exec_id: exec_id > baseline_id, iter_execution_ids_desc()
        ):
            nodes = status_store.planGraph(execution_id).allNodes().iterator()
            while nodes.hasNext():
                scan_pattern = (
                    r"^FileScan parquet .*?Location: \w+\(1 paths\)\[file:([^\]]+)"
                )
                scan_counts.update(re.findall(scan_pattern, nodes.next().desc()))
        return scan_counts

    return count_scans


@pytest.mark.parametrize(
    "query",
    [
        steps.merge_survivor,
        quality.validate_and_split,
        quality.duplicate_id_rows,
        history.detect_changes,
    ],
)
def test_query_scans_each_table_at_most_three_times_across_jobs(
    spark, small_tables, executed_plan, scans, query
):
    executed_plan(query(spark, small_tables))
    scans_by_table = Counter(
        {path.rpartition("/")[2]: count for path, count in scans().items()}
    )
    assert 1 <= scans_by_table["bronze_reviews.parquet"] <= 3
    assert scans_by_table["silver_reviews.parquet"] <= 1


def test_salting_preserves_column_pruning(
    spark, small_tables, everything_is_hot, executed_plan
):
    plan = executed_plan(steps.merge_survivor(spark, small_tables))
    assert "_left_bucket#" in plan
    assert not re.search("ReadSchema.*(historical_data|country)", plan)


@pytest.mark.parametrize(
    "query",
    [history.join_history, history.history_audit, quality.delivery_lag],
)
def test_plan_has_no_python_udfs_or_cross_joins(
    spark, small_tables, executed_plan, query
):
    assert not re.search(
        "Python|Cartesian|NestedLoop", executed_plan(query(spark, small_tables))
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (quality.unpublished_reviews, 1),
        (quality.quarantine_reasons, 1),
        (history.review_version_intervals, 1),
        (fleet.failure_incidents, 1),
        (fleet.failure_recovery_time, 1),
        (history.previous_review_as_of, 2),
    ],
)
def test_number_of_shuffles(spark, small_tables, executed_plan, query, shuffles):
    assert executed_plan(query(spark, small_tables)).count("Exchange ") == shuffles


def test_top_n_applies_window_group_limit_before_shuffle(
    spark, small_tables, executed_plan
):
    plan = executed_plan(insights.top_voted_complaints(spark, small_tables))
    assert re.search("WindowGroupLimit.*Partial", plan)
