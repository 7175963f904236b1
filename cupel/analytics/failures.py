"""Incident and recovery time reports built from the job failure log."""

from pyspark.sql import DataFrame

from cupel.functions.expressions import aliased_columns, struct
from cupel.functions.reports import UNKNOWN_CLIENT, client_list
from cupel.functions.times import epoch_seconds, parse_iso_time, seconds_between
from cupel.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    slice_large_groups,
    with_sessions,
)


def with_failure_time(failures: DataFrame) -> DataFrame:
    """Add `failed_at`, which is null if the record's timestamp can't be parsed."""
    return failures.select("*", *aliased_columns(failed_at=parse_iso_time("timestamp")))


def filter_timestamped_failures(failures: DataFrame) -> DataFrame:
    """Return the failures that have a valid timestamp, parsed into `failed_at`."""
    return with_failure_time(failures).filter("failed_at IS NOT NULL")


def failure_incidents(failures: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each job's failures by `max_gap_seconds` and return one row per incident."""
    order_by = ["failed_at", "failure_id"]
    events = filter_timestamped_failures(failures).select(
        "job", *order_by, "error", "client"
    )
    known_clients = (
        f"sort_array(array_except(client, array(NULL, '', '{UNKNOWN_CLIENT}')))"
    )
    incidents = (
        with_sessions(events, ["job"], order_by, max_gap_seconds)
        .groupBy("job", "session_start")
        .agg(
            *aliased_columns(
                first=f"min({struct(*order_by, 'error')})",
                last_at="max(failed_at)",
                documents="count(*)",
                errors="count(DISTINCT error)",
                segments=f"flatten(collect_set({known_clients}))",
            )
        )
    )
    return incidents.selectExpr(
        "first.failure_id AS first_failure_id",
        "job",
        "session_start AS first_at",
        "last_at",
        "documents",
        "errors",
        "first.error AS first_error",
        f"{client_list('segments')} AS clients",
    )


def failure_recovery_time(failures: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each failure with the job's next finished production run and the time until it ended.

    Failures and runs are unioned into one timeline per job, latest first, to avoid a range join.
    """
    failure_events = with_failure_time(failures).select(
        "job",
        "failed_at",
        *aliased_columns(
            age=f"-{epoch_seconds('failed_at')}", is_run="false", event_id="failure_id"
        ),
    )
    finished_runs = runs.filter("env = 'prod' AND ended_at >= started_at").select(
        "job",
        *aliased_columns(
            age=f"-{epoch_seconds('started_at')}",
            is_run="true",
            event_id="run_id",
            run=struct("started_at", "run_id", "ended_at"),
        ),
    )
    # A run that starts exactly at the failure time sorts after it and doesn't count as a recovery.
    order_by = ["age", "is_run", "event_id"]
    timeline = failure_events.unionByName(finished_runs, allowMissingColumns=True)
    with_recovery = with_running_aggregates(
        slice_large_groups(timeline, ["job"], order_by),
        ["job"],
        order_by,
        recovery=RunningAggregate("min", "run"),
    )
    return with_recovery.filter("NOT is_run").selectExpr(
        "event_id AS failure_id",
        "job",
        "failed_at",
        "recovery.run_id AS recovery_run_id",
        f"double({seconds_between('failed_at', 'recovery.ended_at')}) AS recovery_seconds",
    )
