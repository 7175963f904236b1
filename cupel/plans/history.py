"""Queries over review versions and the history embedded in silver."""

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics import history
from cupel.plans import sql
from cupel.schemas import REVIEW_FIELDS, SNAPSHOT
from cupel.sources.tables import read_table


def join_history(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join incoming reviews to the same person's published reviews."""
    bronze_df = read_table(spark, folder, "bronze_reviews")
    return history.join_history(bronze_df, read_table(spark, folder, "silver_reviews"))


JOIN_HISTORY_SQL = """
    SELECT CASE WHEN is_new IS NULL THEN 'old_only' WHEN copies IS NULL THEN 'new_only'
                ELSE 'both' END AS side,
           coalesce(n.cpf, o.cpf) AS cpf, n.id AS new_id, n.timestamp AS new_timestamp,
           o.app AS old_app, o.timestamp AS old_timestamp, o.rating AS old_rating,
           copies AS old_copies
    FROM (SELECT DISTINCT cpf, id, timestamp, true AS is_new FROM bronze_reviews) n
    FULL JOIN (
        SELECT cpf, app, timestamp, rating, count(*) AS copies FROM silver_reviews GROUP BY ALL
    ) o ON n.cpf = o.cpf"""


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each redelivered review with the fields that changed since it was published."""
    bronze_df = read_table(spark, folder, "bronze_reviews")
    return history.detect_changes(
        bronze_df, read_table(spark, folder, "silver_reviews")
    )


DETECT_CHANGES_SQL = f"""
    SELECT id, odate, timestamp, old_odate, len(changed_fields) > 0 AS changed, changed_fields
    FROM (
        SELECT n.id, n.odate, n.timestamp, o.odate AS old_odate,
               {sql.matching_field_names("n.{} <> o.{}")} AS changed_fields
        FROM (
            SELECT * REPLACE (
                {sql.fold_to_ascii("comment")} AS comment, if(isfinite(rating), rating, NULL) AS rating)
            FROM bronze_reviews
        ) n ASOF JOIN (SELECT * REPLACE ({sql.parse_double("rating")} AS rating) FROM silver_reviews) o
        ON n.id = o.id AND n.odate > o.odate)"""


def previous_review_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each incoming review to the same person's previous published review."""
    bronze_df = read_table(spark, folder, "bronze_reviews")
    return history.previous_review_as_of(
        bronze_df, read_table(spark, folder, "silver_reviews")
    )


PREVIOUS_REVIEW_AS_OF_SQL = """
    WITH incoming AS (
        SELECT DISTINCT id, cpf, timestamp FROM bronze_reviews
        WHERE id IS NOT NULL AND cpf IS NOT NULL AND timestamp IS NOT NULL
    ), earlier AS (
        SELECT n.cpf, n.timestamp, count(*) OVER (PARTITION BY n.cpf, n.timestamp) AS found,
               s.id AS previous_id, s.timestamp AS previous_timestamp, s.app AS previous_app,
               s.rating AS previous_rating
        FROM (SELECT DISTINCT cpf, timestamp FROM incoming) n
        JOIN silver_reviews s ON s.cpf = n.cpf AND s.timestamp < n.timestamp
        QUALIFY row_number() OVER (
            PARTITION BY n.cpf, n.timestamp
            ORDER BY s.timestamp DESC, s.odate DESC, s.id DESC NULLS LAST) = 1
    )
    SELECT id, cpf, timestamp, coalesce(found, 0) AS earlier_rows,
           previous_id, previous_timestamp, previous_app, previous_rating
    FROM incoming LEFT JOIN earlier USING (cpf, timestamp)"""


def review_version_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each published review's versions with validity intervals by load date (SCD Type 2)."""
    return history.review_version_intervals(read_table(spark, folder, "silver_reviews"))


_UNRATED = [field for field in REVIEW_FIELDS if field != "rating"]

REVIEW_VERSION_INTERVALS_SQL = f"""
    WITH compared AS (
        SELECT *, {sql.format_per_field("{} = lag({}) OVER by_date", _UNRATED, " AND ")}
                  AND (rating = lag(rating) OVER by_date OR value = lag(value) OVER by_date) AS same
        FROM (SELECT *, {sql.parse_double("rating")} AS value FROM silver_reviews WHERE id IS NOT NULL)
        WINDOW by_date AS (PARTITION BY id ORDER BY odate)
    ), numbered AS (
        SELECT *, (count(*) FILTER (same IS NOT true) OVER (PARTITION BY id ORDER BY odate))::INT
            AS version
        FROM compared
    )
    SELECT id, version, {sql.format_per_field("arg_min({}, odate) AS {}")}, min(odate) AS valid_from,
           lead(min(odate)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
           valid_to IS NULL AS is_current, count(*) AS deliveries
    FROM numbered GROUP BY id, version"""


def history_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the growth of silver and its embedded history by load date."""
    return history.history_size_profile(read_table(spark, folder, "silver_reviews"))


HISTORY_SIZE_PROFILE_SQL = f"""
    SELECT *, sum(row_bytes + history_bytes) OVER (ORDER BY odate) / 1048576 AS cumulative_mb
    FROM (
        SELECT odate, count(*) AS row_count,
               sum(coalesce(len(historical_data), 0))::BIGINT AS history_entries,
               max(coalesce(len(historical_data), 0))::INTEGER AS longest_history,
               sum(strlen(concat(id, {sql.REVIEW_COLUMNS_SQL}, segmento)))::BIGINT AS row_bytes,
               sum(coalesce(list_sum(list_transform(
                   historical_data, lambda e: strlen(concat({sql.format_per_field("e.{}", SNAPSHOT.names)}))
               )), 0))::BIGINT AS history_bytes
        FROM silver_reviews GROUP BY odate)"""


def explode_history(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the nested history in silver and compare each entry with its parent row."""
    return history.explode_history(read_table(spark, folder, "silver_reviews"))


EXPLODE_HISTORY_SQL = f"""
    SELECT id, odate, position::INTEGER AS position, {sql.format_per_field("entry.{}", SNAPSHOT.names)},
           {sql.matching_field_names("entry.{} <> carrier.{}")} AS changed_fields
    FROM (
        SELECT *, unnest(historical_data) AS entry,
               generate_subscripts(historical_data, 1) AS position
        FROM silver_reviews
    ) carrier"""


def history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find silver rows whose embedded history is inconsistent with earlier load dates."""
    return history.history_audit(read_table(spark, folder, "silver_reviews"))


HISTORY_AUDIT_SQL = f"""
    WITH entries AS (
        SELECT r.id, r.odate, r.cpf AS person, {sql.format_per_field("o.{}")}, true AS is_expected
        FROM silver_reviews r
        JOIN (SELECT DISTINCT odate, {sql.REVIEW_COLUMNS_SQL} FROM silver_reviews) o
          ON o.cpf = r.cpf AND o.odate < r.odate
        WHERE {sql.reviews_differ("r", "o")}
        UNION ALL
        SELECT id, odate, cpf, {sql.format_per_field("entry.{}")}, false
        FROM (SELECT id, odate, cpf, unnest(historical_data) AS entry FROM silver_reviews)
        WHERE entry IS NOT NULL
    ), snapshots AS (
        SELECT id, odate, person, bool_or(is_expected) AS wanted, bool_or(NOT is_expected) AS held
        FROM entries WHERE id IS NOT NULL GROUP BY id, odate, person, {sql.REVIEW_COLUMNS_SQL}
    )
    SELECT id, odate, person AS cpf,
           count(*) FILTER (wanted) AS expected, count(*) FILTER (held) AS embedded,
           count(*) FILTER (NOT held) AS missing, count(*) FILTER (NOT wanted) AS extra
    FROM snapshots GROUP BY id, odate, person HAVING missing + extra > 0"""
