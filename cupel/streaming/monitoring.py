"""Streaming monitoring of data quality and job failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from cupel.analytics.failures import filter_timestamped_failures
from cupel.functions.expressions import all_present, aliased_columns, percentage
from cupel.functions.times import epoch_seconds, seconds_between
from cupel.operators.validation import BAD_DATA, PASSED
from cupel.schemas import CRITICAL_FIELDS, REVIEW_FIELDS, build_schema
from cupel.sources.keyed_table import KeyedTable
from cupel.streaming.sinks import BatchedTable, for_each_batch, upsert_updates

# Maximum number of documents that a single error writes to the failure log.
DOCUMENTS_PER_ERROR = 3

RETRY_WINDOW_SECONDS = 24 * 3600

# Failures and runs are joined on job and a time bucket of this size, to reduce skew from busy jobs.
_PERIOD_SECONDS = RETRY_WINDOW_SECONDS // 2


def hourly_quality_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `track_hourly_quality`."""
    schema = build_schema(
        "app",
        hour_start=TimestampNTZType(),
        row_count=LongType(),
        invalid_count=LongType(),
        invalid_percentage=DoubleType(),
        null_code=IntegerType(),
    )
    return KeyedTable(spark, path, schema, ["app", "hour_start"])


def track_hourly_quality(
    raw_df: DataFrame, target: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert row counts, invalid percentage and null check code per app and landing hour."""
    aggregations = aliased_columns(
        row_count="count(*)",
        invalid_count=f"count_if(NOT {all_present(REVIEW_FIELDS)})",
        null_code=f"IF(every({all_present(CRITICAL_FIELDS)}), {PASSED}, {BAD_DATA})",
    )
    hourly_df = raw_df.groupBy("app", window("landed_at", "1 hour")).agg(*aggregations)
    derived_columns = aliased_columns(
        hour_start="window.start",
        invalid_percentage=percentage("invalid_count", "row_count"),
    )
    return upsert_updates(
        hourly_df.select("*", *derived_columns), target, checkpoint, every
    )


def alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `raise_failure_alerts`."""
    schema = build_schema(
        "job",
        window_start=TimestampNTZType(),
        documents=LongType(),
        first_at=TimestampNTZType(),
        last_at=TimestampNTZType(),
        priority=StringType(),
    )
    return KeyedTable(spark, path, schema, ["job", "window_start"])


def raise_failure_alerts(
    failures_df: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert alerts for jobs with multiple errors in a one-hour window sliding every 15 minutes."""
    aggregations = aliased_columns(
        documents="count(*)",
        first_at="min(failed_at)",
        last_at="max(failed_at)",
        priority="min(priority)",
    )
    sliding_window = window("failed_at", "60 minutes", "15 minutes")
    windowed_df = (
        filter_timestamped_failures(failures_df)
        .groupBy("job", sliding_window)
        .agg(*aggregations)
    )
    alerts_df = windowed_df.filter(f"documents > {DOCUMENTS_PER_ERROR}")
    return upsert_updates(
        alerts_df.selectExpr("*", "window.start AS window_start"),
        target,
        checkpoint,
        every,
    )


def retries_table(spark: SparkSession, path: str) -> BatchedTable:
    """Return the target table for `match_retries`."""
    schema = build_schema(
        failure_id=LongType(),
        run_id=LongType(),
        job=StringType(),
        wait_seconds=DoubleType(),
        finished=BooleanType(),
    )
    return BatchedTable(spark, path, schema)


def match_retries(
    failures_df: DataFrame,
    runs_df: DataFrame,
    target: BatchedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join each failure to the same job's runs started within 24 hours after it, and append them.

    A run is compared only with failures whose retry window overlaps its time bucket. Either side
    may arrive first or arbitrarily late, so both are retained in the join state.
    """
    first_bucket = f"floor({epoch_seconds('failed_at')}) DIV {_PERIOD_SECONDS}"
    last_bucket = f"{first_bucket} + {RETRY_WINDOW_SECONDS // _PERIOD_SECONDS}"
    bucketed_failures_df = filter_timestamped_failures(failures_df).select(
        "failure_id",
        "job",
        "failed_at",
        *aliased_columns(period=f"explode(sequence({first_bucket}, {last_bucket}))"),
    )
    bucketed_runs_df = runs_df.select(
        "run_id",
        "started_at",
        *aliased_columns(
            run_job="job",
            run_period=f"floor({epoch_seconds('started_at')}) DIV {_PERIOD_SECONDS}",
            finished="ended_at IS NOT NULL",
        ),
    )
    wait_seconds = seconds_between("failed_at", "started_at")
    in_retry_window = (
        f"started_at > failed_at AND {wait_seconds} <= {RETRY_WINDOW_SECONDS}"
    )
    joined_df = bucketed_failures_df.join(
        bucketed_runs_df,
        expr(f"job = run_job AND period = run_period AND {in_retry_window}"),
    )
    retries_df = joined_df.select(
        "*", *aliased_columns(wait_seconds=f"double({wait_seconds})")
    )
    return for_each_batch(retries_df, target, checkpoint, every)
