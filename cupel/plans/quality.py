"""Data quality checks and profiling for the raw and quarantine zones."""

from pyspark.sql import DataFrame, SparkSession

from cupel import schemas
from cupel.analytics import deliveries, raw_quality
from cupel.jobs import split
from cupel.operators.validation import run_checks
from cupel.plans import sql
from cupel.schemas import CRITICAL_FIELDS, REVIEW_FIELDS
from cupel.sources.scratch import new_scratch_path
from cupel.sources.tables import read_table


def validate_and_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw rows to valid and invalid folders and read both back with rejection reasons."""
    bronze_df = read_table(spark, folder, "bronze_reviews")
    valid_table, invalid_table, _ = split.validate_and_split(
        bronze_df, new_scratch_path(spark, "split")
    )
    columns = ("odate", "id", *REVIEW_FIELDS, "reasons")
    valid_df = valid_table.read().selectExpr("'valid' AS zone", *columns)
    return valid_df.unionByName(
        invalid_table.read().selectExpr("'invalid' AS zone", *columns)
    )


VALIDATE_AND_SPLIT_SQL = f"""
    SELECT if(len(reasons) = 0, 'valid', 'invalid') AS zone, * FROM (
        SELECT odate, id, {sql.REVIEW_COLUMNS_SQL}, list_concat(
            list_transform(
                {sql.matching_field_names("{} IS NULL", ("id", *REVIEW_FIELDS))}, lambda n: 'null_' || n),
            if(count(id) OVER (PARTITION BY odate, id) > 1, ['duplicate_id'], [])
        ) AS reasons
        FROM bronze_reviews)"""


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the duplicate, null and type checks on the raw data for each load date."""
    return run_checks(read_table(spark, folder, "bronze_reviews"), within=["odate"])


QUALITY_CHECKS_SQL = f"""
    WITH dates AS (
        SELECT odate, count(*) AS total_records, count(DISTINCT id) FILTER (copies > 1) AS repeated,
               {sql.format_per_field("count(*) - count({})", CRITICAL_FIELDS, " + ")} AS null_values,
               concat_ws(
                   ',', {sql.format_per_field("'{}=' || nullif(count(*) - count({}), 0)", CRITICAL_FIELDS)}
               ) AS per_column,
               count(*) - count(TRY_CAST(trunc(rating) AS INTEGER)) AS non_numeric
        FROM (SELECT *, count(*) OVER (PARTITION BY odate, id) AS copies FROM bronze_reviews)
        GROUP BY odate
    ), checks (odate, total_records, check_name, offenders, failure, null_columns, good, bad) AS (
        SELECT odate, total_records, 'duplicate_check', repeated, 409, NULL,
               'No id is repeated.', 'Repeated values of id: ' || repeated FROM dates
        UNION ALL
        SELECT odate, total_records, 'null_check', null_values, 400, nullif(per_column, ''),
               'The critical columns hold no nulls.', 'Nulls in critical columns: ' || per_column
        FROM dates
        UNION ALL
        SELECT odate, total_records, 'type_consistency_check', non_numeric, 400, NULL,
               'Every rating is a number.', 'Rows whose rating is no number: ' || non_numeric
        FROM dates
    )
    SELECT odate, check_name, offenders = 0 AS status, if(status, 200, failure) AS code, offenders,
           null_columns, total_records, if(status, good, bad || '.') AS message
    FROM checks"""


def duplicate_id_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw rows with duplicate ids, along with each id's row, load date and version counts."""
    return raw_quality.duplicate_id_rows(read_table(spark, folder, "bronze_reviews"))


DUPLICATE_ID_ROWS_SQL = f"""
    SELECT id, odate, app, cpf, rating, timestamp, copies, load_dates, versions
    FROM bronze_reviews JOIN (
        SELECT id, count(*) AS copies, count(DISTINCT odate) AS load_dates,
               count(DISTINCT ({sql.REVIEW_COLUMNS_SQL})) AS versions
        FROM bronze_reviews GROUP BY id
    ) USING (id)
    WHERE copies > 1"""


def non_numeric_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Find silver, quarantine and legacy rows whose rating can't be parsed as a number."""
    zones = ("silver", "quarantine", "legacy")
    return raw_quality.non_numeric_ratings(
        {zone: read_table(spark, folder, f"{zone}_reviews") for zone in zones}
    )


NON_NUMERIC_RATINGS_SQL = f"""
    SELECT *, CASE WHEN rating IS NULL THEN 'null'
                   WHEN {sql.parse_double("rating")} IS NULL THEN 'not_a_number'
                   ELSE 'overflow' END AS problem
    FROM (
        SELECT 'silver' AS zone, odate, id, app, rating FROM silver_reviews
        UNION ALL SELECT 'quarantine', odate, id, app, rating FROM quarantine_reviews
        UNION ALL SELECT 'legacy', odate, id, app, rating FROM legacy_reviews)
    WHERE {sql.parse_integer("rating")} IS NULL"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths for each raw column and load date."""
    bronze_df = read_table(spark, folder, "bronze_reviews")
    return raw_quality.column_profile(
        bronze_df, schemas.RAW_FILE.names, within=["odate"]
    )


COLUMN_PROFILE_SQL = sql.format_per_field(
    r"""
    SELECT odate, '{}' AS column_name, count(*) AS row_count, count(*) - count({}) AS null_count,
           100 * null_count / row_count AS null_percentage, count(DISTINCT {}) AS distinct_count,
           if('{}' IN ('rating', 'votes_count'), NULL,
              count(*) FILTER (regexp_full_match({}::VARCHAR, '[ \t\r\n]*'))) AS blank_count,
           if(blank_count IS NULL, NULL, max(length({}::VARCHAR)))::INTEGER AS max_length
    FROM bronze_reviews GROUP BY odate""",
    schemas.RAW_FILE.names,
    " UNION ALL ",
)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw row counts by load outcome for each load date."""
    bronze_df = read_table(spark, folder, "bronze_reviews")
    return raw_quality.load_reconciliation(
        bronze_df, read_table(spark, folder, "silver_reviews")
    )


_FATES = ("skipped", "without_id", "collapsed", "complete", "rescued", "rejected")

LOAD_RECONCILIATION_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY odate, id, {sql.IN_SEGMENT} ORDER BY {sql.LATEST_FIRST}) AS place
        FROM (SELECT * REPLACE (rating::VARCHAR AS rating) FROM bronze_reviews)
    ), fates AS (
        SELECT odate, CASE
            WHEN NOT {sql.IN_SEGMENT} THEN 'skipped'
            WHEN id IS NULL THEN 'without_id'
            WHEN place > 1 THEN 'collapsed'
            WHEN {sql.IS_COMPLETE} THEN 'complete'
            WHEN EXISTS (SELECT 1 FROM silver_reviews s WHERE s.cpf = r.cpf AND s.odate < r.odate)
                THEN 'rescued'
            ELSE 'rejected' END AS fate
        FROM ranked r
    )
    SELECT odate, count(*) AS landed, {sql.format_per_field("count(*) FILTER (fate = '{}') AS {}", _FATES)}
    FROM fates GROUP BY odate"""


def unpublished_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Find review versions in the raw zone that were neither published nor rejected."""
    table_names = ("bronze_reviews", "silver_reviews", "quarantine_reviews")
    return raw_quality.unpublished_reviews(
        *(read_table(spark, folder, name) for name in table_names)
    )


UNPUBLISHED_REVIEWS_SQL = """
    SELECT id, cpf, app, timestamp FROM bronze_reviews
    EXCEPT SELECT id, cpf, app, timestamp FROM silver_reviews
    EXCEPT SELECT id, cpf, app, timestamp FROM quarantine_reviews"""


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of ten valid and ten invalid raw rows."""
    return raw_quality.preview_rows(read_table(spark, folder, "bronze_reviews"))


PREVIEW_ROWS_SQL = f"""
    SELECT if({sql.IS_COMPLETE}, 'valid', 'invalid') AS zone,
           (row_number() OVER (
               PARTITION BY zone ORDER BY id NULLS LAST, {sql.format_per_field("{} NULLS LAST")}
           ))::INTEGER AS position,
           id, {sql.REVIEW_COLUMNS_SQL}
    FROM bronze_reviews QUALIFY position <= 10"""


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quarantined row's rejection reasons and later publication date, if any."""
    quarantine_df = read_table(spark, folder, "quarantine_reviews")
    return raw_quality.quarantine_reasons(
        quarantine_df, read_table(spark, folder, "silver_reviews")
    )


QUARANTINE_REASONS_SQL = f"""
    SELECT odate, id, app, {sql.matching_field_names("{} IS NULL")} AS missing,
           (SELECT count(*) + 1 FROM quarantine_reviews e
            WHERE e.id = q.id AND e.odate < q.odate)::INTEGER AS attempt,
           (SELECT min(s.odate) FROM silver_reviews s
            WHERE s.id = q.id AND s.odate > q.odate) AS published_odate
    FROM quarantine_reviews q"""


def delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize review ingestion lag per app and load date."""
    return deliveries.delivery_lag(read_table(spark, folder, "bronze_reviews"))


LAGS_SQL = f"""
    SELECT app, odate, {sql.seconds_between(sql.parse_iso_timestamp("timestamp"), "landed_at")} AS lag
    FROM bronze_reviews"""

DELIVERY_LAG_SQL = f"""
    SELECT app, odate, count(*) AS row_count, count(*) - count(lag) AS unreadable,
           count(*) FILTER (lag < 0) AS future,
           count(*) FILTER (lag >= 0 AND lag < 3600) AS within_hour,
           count(*) FILTER (lag >= 3600 AND lag < 86400) AS within_day,
           count(*) FILTER (lag >= 86400 AND lag < 604800) AS within_week,
           count(*) FILTER (lag >= 604800) AS older,
           median(lag) FILTER (lag >= 0) AS median_lag_seconds
    FROM ({LAGS_SQL}) GROUP BY app, odate"""


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of each app's lag from event time to ingestion."""
    return deliveries.approx_lag_quantiles(read_table(spark, folder, "bronze_reviews"))


def resubmitted_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Find bursts in which a person submitted the same review under multiple ids."""
    return deliveries.resubmitted_reviews(read_table(spark, folder, "bronze_reviews"))


RESUBMITTED_REVIEWS_SQL = f"""
    WITH sent AS (
        SELECT cpf, app, comment, id, {sql.parse_iso_timestamp("timestamp")} AS sent_at FROM bronze_reviews
        WHERE id IS NOT NULL AND cpf IS NOT NULL AND comment IS NOT NULL AND sent_at IS NOT NULL
    ), spaced AS (
        SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY cpf, app, comment ORDER BY sent_at)
                  + INTERVAL 600 SECOND AS after_pause
        FROM sent
    ), numbered AS (
        SELECT *, count(*) FILTER (after_pause)
                  OVER (PARTITION BY cpf, app, comment ORDER BY sent_at) AS burst
        FROM spaced
    )
    SELECT cpf, app, comment, min(sent_at) AS first_at, max(sent_at) AS last_at,
           count(DISTINCT id) AS ids, min(id) AS first_id
    FROM numbered GROUP BY cpf, app, comment, burst HAVING ids > 1"""
