"""Check that every catalog query with reference SQL returns exactly the same result as that SQL."""

import re

import pytest

from cupel.plans import sql
from cupel.plans.catalog import all_queries, get_reference_sql
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

SKEW_MITIGATED_QUERIES = [
    "delivery_lag",
    "detect_changes",
    "duplicate_id_rows",
    "failure_incidents",
    "failure_recovery_time",
    "history_audit",
    "identity_components",
    "join_history",
    "join_history_salted",
    "merge_survivor",
    "previous_review_as_of",
    "purge_inactive_persons",
    "quarantine_replay",
    "rating_transitions",
    "rebuild_silver_history",
    "resubmitted_reviews",
    "run_health_weekly",
    "run_volume_anomalies",
    "validate_and_split",
]

# Queries whose results depend most on realistic free text, paths and payloads.
CONTENT_HEAVY_QUERIES = [
    "complaint_terms",
    "detect_changes",
    "history_audit",
    "identity_components",
    "parse_run_reports",
    "path_lineage",
]


def assert_query_matches_sql(spark, name: str, tables_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, tables_dir), get_reference_sql(QUERIES[name]), tables_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases(spark, awkward_tables, name):
    assert_query_matches_sql(spark, name, awkward_tables)


@pytest.mark.parametrize("name", SKEW_MITIGATED_QUERIES)
def test_matches_reference_sql_with_skew_mitigation(
    spark, awkward_tables, everything_is_hot, name
):
    assert_query_matches_sql(spark, name, awkward_tables)


@pytest.mark.parametrize("name", CONTENT_HEAVY_QUERIES)
def test_matches_reference_sql_on_realistic_data(spark, medium_tables, name):
    assert_query_matches_sql(spark, name, medium_tables)
