"""Monitoring queries over the run and failure logs of the load jobs."""

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics import failures, runs
from cupel.jobs import messages
from cupel.plans import sql
from cupel.plans.sandbox import LAST_DATE
from cupel.schemas import CHECK_NAMES
from cupel.sources.scratch import new_scratch_path
from cupel.sources.tables import read_table

_IS_OBJECT = (
    "coalesce(json_valid(payload) AND try(json_type(payload)) = 'OBJECT', false)"
)
_DURATION = sql.seconds_between("started_at", "ended_at")

TIMED_FAILURES_SQL = (
    f"SELECT *, {sql.parse_iso_timestamp('timestamp')} AS failed_at FROM run_failures"
)


def append_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Route incoming run messages to the success, failure and reject logs and read them back."""
    path = new_scratch_path(spark, "run-log")
    messages.append_new_messages(read_table(spark, folder, "run_messages"), path)
    return messages.read_routed_messages(spark, path)


APPEND_RUN_LOG_SQL = f"""
    WITH judged AS (
        SELECT DISTINCT *, CASE
            WHEN kind IS NULL OR lower(kind) NOT IN ('success', 'fail') THEN 'unknown_kind'
            WHEN lower(kind) = 'fail' AND coalesce(error, '') = '' THEN 'missing_error'
            WHEN lower(kind) = 'success' AND coalesce(payload, '') = '' THEN 'missing_payload'
            WHEN lower(kind) = 'success' AND NOT {_IS_OBJECT} THEN 'bad_json' END AS reason,
            list_sort(list_distinct(segments)) AS known
        FROM run_messages
    )
    SELECT message_id, if(reason IS NULL, lower(kind), 'rejected') AS destination, reason,
           if(destination = 'success', payload, NULL) AS document,
           if(destination = 'fail', error, NULL) AS error,
           if(destination = 'fail', if(len(known) > 0, known, ['UNKNOWN_CLIENT']), NULL) AS client
    FROM judged"""


def reports_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export finished runs as JSON Lines and read back each document with selected fields."""
    log = messages.export_runs(
        read_table(spark, folder, "job_runs"), new_scratch_path(spark, "export")
    )
    return log.read().selectExpr(
        "run_id",
        "document",
        "total_records",
        "validation_results.null_check.code AS null_check_code",
        "validation_results.type_consistency_check.message AS type_check_message",
    )


REPORTS_TO_JSON_SQL = """
    SELECT run_id,
           to_json({
               run_id: run_id, application_id: application_id, source: {app: job},
               valid_data: {count: valid_count}, invalid_data: {count: invalid_count},
               total_records: valid_count + invalid_count, validation_results: validation_results
           })::VARCHAR AS document,
           valid_count + invalid_count AS total_records,
           validation_results.null_check.code AS null_check_code,
           validation_results.type_consistency_check.message AS type_check_message
    FROM job_runs WHERE ended_at IS NOT NULL"""


def parse_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON reports in success messages into typed columns, flagging malformed ones."""
    return runs.parse_run_reports(read_table(spark, folder, "run_messages"))


def _json_number(path: str, sql_type: str) -> str:
    return f"TRY_CAST(json_extract(report, '$.{path}')::VARCHAR AS {sql_type})"


PARSE_RUN_REPORTS_SQL = rf"""
    WITH reports AS (
        SELECT DISTINCT message_id, {_IS_OBJECT} AS well_formed,
               if(well_formed, payload, NULL) AS report
        FROM run_messages WHERE lower(kind) = 'success'
    )
    SELECT message_id, well_formed, report ->> 'application_id' AS application_id,
           report ->> '$.source.app' AS job,
           {_json_number("total_records", "BIGINT")} AS total_records,
           {_json_number("valid_data.count", "BIGINT")} AS valid_count,
           {_json_number("invalid_data.percentage", "DOUBLE")} AS invalid_percentage,
           {_json_number("error_count", "INTEGER")} AS error_count,
           {_json_number("validation_results.duplicate_check.code", "INTEGER")} AS duplicate_code,
           report ->> 'type_client' AS type_client,
           TRY_CAST(regexp_extract(report ->> 'total_processing_time', '^(\d+\.\d\d) min$', 1)
               AS DOUBLE) AS minutes,
           try_strptime(
               regexp_extract(report ->> '$._ts.start_ts', '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d$'),
               '%Y-%m-%d %H:%M:%S') AS started_at
    FROM reports"""


def format_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Format each run's timestamps and duration as they appear in a run report."""
    return runs.format_run_times(read_table(spark, folder, "job_runs"))


FORMAT_RUN_TIMES_SQL = """
    SELECT run_id, strftime(started_at, '%Y-%m-%d %H:%M:%S') AS start_ts,
           strftime(ended_at, '%Y-%m-%d %H:%M:%S') AS end_ts,
           strftime(ended_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS report_time,
           CASE WHEN ended_at >= started_at
                THEN printf('%d.%02d min', hundredths // 100, hundredths % 100)
           END AS total_processing_time
    FROM (
        SELECT *, (epoch_us(ended_at) - epoch_us(started_at) + 300000) // 600000 AS hundredths
        FROM job_runs)"""


def check_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each finished run's totals, percentages, passed and failed checks, and segments."""
    return runs.summarize_checks(read_table(spark, folder, "job_runs"))


CHECK_TALLY_SQL = f"""
    SELECT run_id, job, valid + invalid AS total_records,
           if(total_records > 0, 100 * valid / total_records, 0) AS valid_percentage,
           if(total_records > 0, 100 * invalid / total_records, 0) AS invalid_percentage,
           {sql.format_per_field("(validation_results.{}.status IS true)::INT", CHECK_NAMES, " + ")}
               AS success_count,
           3 - success_count AS error_count,
           if(len(segments) > 0, list_aggregate(list_sort(list_distinct(
               list_transform(segments, lambda s: upper(coalesce(s, 'UNKNOWN')))
           )), 'string_agg', ','), 'NA') AS type_client
    FROM (
        SELECT *, coalesce(valid_count, 0) AS valid, coalesce(invalid_count, 0) AS invalid
        FROM job_runs WHERE ended_at IS NOT NULL)"""


def run_health_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate runs, stops, rejection rate, failed checks and duration percentiles by job and week."""
    return runs.run_health_weekly(read_table(spark, folder, "job_runs"))


RUN_HEALTH_WEEKLY_SQL = f"""
    SELECT * EXCLUDE (durations),
           durations[ceil(50 * len(durations) / 100)::INT] AS p50_seconds,
           durations[ceil(95 * len(durations) / 100)::INT] AS p95_seconds
    FROM (
        SELECT job, env, date_trunc('week', started_at)::DATE AS week, count(*) AS runs,
               count(*) - count(ended_at) AS stopped,
               count(*) FILTER ({sql.format_per_field("NOT validation_results.{}.status", CHECK_NAMES, " OR ")})
                   AS runs_with_failed_check,
               sum(coalesce(valid_count, 0) + coalesce(invalid_count, 0))::BIGINT AS records,
               if(records > 0, 100 * sum(coalesce(invalid_count, 0)) / records, 0)
                   AS invalid_percentage,
               list_sort(list({_DURATION}) FILTER (ended_at >= started_at)) AS durations
        FROM job_runs GROUP BY job, env, week)"""


def missed_load_dates(
    spark: SparkSession,
    folder: str,
    first_date: str = "20250101",
    last_date: str = LAST_DATE,
) -> DataFrame:
    """Find each job's ranges of consecutive load dates that need a backfill."""
    return runs.missed_load_dates(
        read_table(spark, folder, "job_runs"), first_date, last_date
    )


MISSED_LOAD_DATES_SQL = """
    WITH days AS (
        SELECT job,
               unnest(generate_series(DATE '2025-01-01', DATE '2025-04-07', INTERVAL 1 DAY))::DATE
                   AS day
        FROM (SELECT DISTINCT job FROM job_runs)
    ), missed AS (
        SELECT *, day - (row_number() OVER (PARTITION BY job ORDER BY day))::INT AS stretch
        FROM days d WHERE NOT EXISTS (
            SELECT 1 FROM job_runs r
            WHERE r.job = d.job AND env = 'prod' AND ended_at IS NOT NULL
              AND odate = strftime(day, '%Y%m%d'))
    )
    SELECT job, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS days
    FROM missed GROUP BY job, stretch"""


def run_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each production run's volume against the median of the job's previous seven runs."""
    return runs.run_volume_anomalies(read_table(spark, folder, "job_runs"))


RUN_VOLUME_ANOMALIES_SQL = """
    SELECT run_id, job, total_records,
           if(count(*) OVER recent = 7, quantile_disc(total_records, 0.5) OVER recent, NULL)
               AS baseline,
           CASE WHEN total_records = 0 THEN 'empty' WHEN baseline IS NULL THEN 'no_baseline'
                WHEN 2 * total_records < baseline THEN 'low'
                WHEN total_records > 2 * baseline THEN 'high' ELSE 'normal' END AS verdict
    FROM (SELECT *, valid_count + invalid_count AS total_records FROM job_runs)
    WHERE env = 'prod' AND ended_at IS NOT NULL AND total_records IS NOT NULL
    WINDOW recent AS (
        PARTITION BY job ORDER BY started_at, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""


def run_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run's duration with a per-job linear regression on record count."""
    return runs.run_duration_model(read_table(spark, folder, "job_runs"))


RUN_DURATION_MODEL_SQL = f"""
    WITH measured AS (
        SELECT run_id, job, valid_count + invalid_count AS records, {_DURATION} AS seconds
        FROM job_runs WHERE records IS NOT NULL AND ended_at >= started_at
    ), lines AS (
        SELECT job, regr_intercept(seconds, records) AS startup_seconds,
               regr_slope(seconds, records) AS seconds_per_record
        FROM measured GROUP BY job HAVING count(DISTINCT records) > 1
    )
    SELECT *, startup_seconds + seconds_per_record * records AS expected_seconds,
           seconds > 2 * expected_seconds AS slow
    FROM measured LEFT JOIN lines USING (job)"""


def failure_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the failure log's duplicate documents and retries into incidents per job."""
    return failures.failure_incidents(read_table(spark, folder, "run_failures"))


FAILURE_INCIDENTS_SQL = f"""
    WITH spaced AS (
        SELECT *, failed_at > lag(failed_at) OVER (PARTITION BY job ORDER BY failed_at)
                  + INTERVAL 30 MINUTE AS after_pause
        FROM ({TIMED_FAILURES_SQL}) WHERE failed_at IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY job ORDER BY failed_at)
            AS incident
        FROM spaced
    )
    SELECT * REPLACE (if(len(clients) > 0, clients, ['UNKNOWN_CLIENT']) AS clients) FROM (
        SELECT first(failure_id ORDER BY failed_at, failure_id) AS first_failure_id, job,
               min(failed_at) AS first_at, max(failed_at) AS last_at, count(*) AS documents,
               count(DISTINCT error) AS errors,
               first(error ORDER BY failed_at, failure_id) AS first_error,
               list_sort(list_filter(
                   list_distinct(flatten(list(client))), lambda c: c NOT IN ('', 'UNKNOWN_CLIENT')
               )) AS clients
        FROM numbered GROUP BY job, incident)"""


def failure_recovery_time(spark: SparkSession, folder: str) -> DataFrame:
    """Find the job's next finished production run and the time to recovery for each failure."""
    failures_df = read_table(spark, folder, "run_failures")
    return failures.failure_recovery_time(
        failures_df, read_table(spark, folder, "job_runs")
    )


FAILURE_RECOVERY_TIME_SQL = f"""
    SELECT failure_id, f.job, failed_at, run_id AS recovery_run_id,
           {sql.seconds_between("failed_at", "ended_at")} AS recovery_seconds
    FROM ({TIMED_FAILURES_SQL}) f
    LEFT JOIN (SELECT * FROM job_runs WHERE env = 'prod' AND ended_at >= started_at) r
      ON r.job = f.job AND started_at > failed_at
    QUALIFY row_number() OVER (PARTITION BY failure_id ORDER BY started_at, run_id) = 1"""
