"""Health metrics for load jobs, computed from their run log."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType

from cupel.dates import as_date
from cupel.functions.documents import is_json_object, parse_json_permissive
from cupel.functions.expressions import aliased_columns, percentage, struct
from cupel.functions.reports import count_checks_with_status, is_kind, segment_label
from cupel.functions.times import (
    format_minutes,
    format_plain_time,
    format_report_time,
    parse_load_date,
    parse_minutes,
    parse_plain_time,
    seconds_between,
    week_start,
)
from cupel.operators.joins import salted_lookup_join
from cupel.operators.ordered import values_at_ranks, with_preceding_values
from cupel.schemas import CHECK_NAMES, build_schema

_DURATION_SECONDS = seconds_between("started_at", "ended_at")

_RUN_REPORT_SCHEMA = build_schema(
    "application_id",
    "type_client",
    "total_processing_time",
    source=build_schema("app"),
    total_records=LongType(),
    valid_data=build_schema(count=LongType()),
    invalid_data=build_schema(percentage=DoubleType()),
    error_count=IntegerType(),
    validation_results=build_schema(duplicate_check=build_schema(code=IntegerType())),
    _ts=build_schema("start_ts"),
)


def format_run_times(runs: DataFrame) -> DataFrame:
    """Format each run's start, end, report time and duration as they appear in run reports."""
    return runs.select(
        "run_id",
        *aliased_columns(
            start_ts=format_plain_time("started_at"),
            end_ts=format_plain_time("ended_at"),
            report_time=format_report_time("ended_at"),
            total_processing_time=format_minutes("started_at", "ended_at"),
        ),
    )


def summarize_checks(runs: DataFrame) -> DataFrame:
    """Summarize each finished run's totals, checks and segments. A null status counts as failed."""
    valid_count = "coalesce(valid_count, 0)"
    invalid_count = "coalesce(invalid_count, 0)"
    return runs.filter("ended_at IS NOT NULL").select(
        "run_id",
        "job",
        *aliased_columns(
            total_records=f"{valid_count} + {invalid_count}",
            valid_percentage=percentage(valid_count, "total_records"),
            invalid_percentage=percentage(invalid_count, "total_records"),
            success_count=count_checks_with_status("validation_results", True),
            error_count=f"{len(CHECK_NAMES)} - success_count",
            type_client=segment_label("segments"),
        ),
    )


def parse_run_reports(messages: DataFrame) -> DataFrame:
    """Parse success payloads into typed columns. An invalid value nulls only its own column."""
    payloads = (
        messages.filter(is_kind("success")).select("message_id", "payload").distinct()
    )
    reports = payloads.select(
        "message_id",
        *aliased_columns(
            well_formed=is_json_object("payload"),
            report=parse_json_permissive(
                "IF(well_formed, payload, NULL)", _RUN_REPORT_SCHEMA
            ),
        ),
    )
    return reports.selectExpr(
        "message_id",
        "well_formed",
        "report.application_id",
        "report.source.app AS job",
        "report.total_records",
        "report.valid_data.count AS valid_count",
        "report.invalid_data.percentage AS invalid_percentage",
        "report.error_count",
        "report.validation_results.duplicate_check.code AS duplicate_code",
        "report.type_client",
        f"{parse_minutes('report.total_processing_time')} AS minutes",
        f"{parse_plain_time('report._ts.start_ts')} AS started_at",
    )


def run_health_weekly(runs: DataFrame) -> DataFrame:
    """Aggregate run health metrics by job, environment and week.

    Includes counts of all runs, unfinished runs and runs with a failed check, along with record
    volume, rejection rate and exact p50 and p95 durations.
    """
    group_keys = ["job", "env", "week"]
    run_durations = runs.select(
        "*",
        *aliased_columns(
            week=week_start("started_at"), seconds=f"double({_DURATION_SECONDS})"
        ),
    )
    invalid_count = "coalesce(sum(invalid_count), 0)"
    record_count = f"coalesce(sum(valid_count), 0) + {invalid_count}"
    totals = run_durations.groupBy(*group_keys).agg(
        *aliased_columns(
            runs="count(*)",
            stopped="count_if(ended_at IS NULL)",
            runs_with_failed_check=(
                f"count_if({count_checks_with_status('validation_results', False)} > 0)"
            ),
            records=record_count,
            invalid_percentage=percentage(invalid_count, record_count),
        )
    )
    percentiles = values_at_ranks(
        run_durations.filter("seconds >= 0"),
        group_keys,
        "seconds",
        p50_seconds="(50 * n + 99) DIV 100",
        p95_seconds="(95 * n + 99) DIV 100",
    )
    return totals.join(percentiles, group_keys, "left")


def missed_load_dates(runs: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """Find each job's gaps in a range: consecutive load dates with no finished production run."""
    start, end = (f"DATE '{as_date(day)}'" for day in (first_date, last_date))
    is_covered = (
        f"env = 'prod' AND ended_at IS NOT NULL AND day BETWEEN {start} AND {end}"
    )
    coverage = (
        runs.select("*", *aliased_columns(day=parse_load_date("odate")))
        .groupBy("job")
        .agg(
            *aliased_columns(
                covered=f"sort_array(collect_set(IF({is_covered}, day, NULL)))"
            )
        )
    )
    gap_bounds = struct(first_date="earlier + 1", last_date="later - 1")
    gaps_expr = f"""zip_with(
        array_prepend(covered, {start} - 1),
        array_append(covered, {end} + 1),
        (earlier, later) -> {gap_bounds})"""
    gaps = coverage.selectExpr("job", f"inline({gaps_expr})").filter(
        "first_date <= last_date"
    )
    return gaps.select(
        "*", *aliased_columns(days="datediff(last_date, first_date) + 1")
    )


def run_volume_anomalies(runs: DataFrame, window_size: int = 7) -> DataFrame:
    """Classify each finished production run's volume against the rolling median of prior runs."""
    if window_size < 1 or window_size % 2 == 0:
        raise ValueError(
            "The number of recent runs must be odd, so that one of them is the median"
        )
    volumes = (
        runs.filter("env = 'prod' AND ended_at IS NOT NULL")
        .selectExpr(
            "run_id",
            "job",
            "started_at",
            "valid_count + invalid_count AS total_records",
        )
        .filter("total_records IS NOT NULL")
    )
    windowed_volumes = with_preceding_values(
        volumes, ["job"], ["started_at", "run_id"], "total_records", window_size
    )
    median = f"sort_array(preceding_values)[{window_size // 2}]"
    verdict = """CASE
        WHEN total_records = 0 THEN 'empty'
        WHEN baseline IS NULL THEN 'no_baseline'
        WHEN total_records < baseline / 2 THEN 'low'
        WHEN total_records / 2 > baseline THEN 'high'
        ELSE 'normal' END"""
    baseline = f"IF(size(preceding_values) = {window_size}, {median}, NULL)"
    return windowed_volumes.select(
        "run_id",
        "job",
        "total_records",
        *aliased_columns(baseline=baseline, verdict=verdict),
    )


def run_duration_model(runs: DataFrame) -> DataFrame:
    """Fit a per-job linear regression of duration on record count and score each finished run.

    A run is flagged `slow` if it took more than twice the predicted duration.
    """
    run_metrics = (
        runs.filter("ended_at >= started_at")
        .select(
            "run_id",
            "job",
            *aliased_columns(
                records="valid_count + invalid_count",
                seconds=f"double({_DURATION_SECONDS})",
            ),
        )
        .filter("records IS NOT NULL")
    )
    aggregations = aliased_columns(
        has_spread="min(records) < max(records)",
        startup_seconds="regr_intercept(seconds, records)",
        seconds_per_record="regr_slope(seconds, records)",
    )
    coefficients = run_metrics.groupBy("job").agg(*aggregations).filter("has_spread")
    return salted_lookup_join(
        run_metrics, coefficients, ["job"], spread_by=["run_id"]
    ).select(
        *run_metrics.columns,
        "startup_seconds",
        "seconds_per_record",
        *aliased_columns(
            expected_seconds="startup_seconds + seconds_per_record * records",
            slow="seconds > 2 * expected_seconds",
        ),
    )
