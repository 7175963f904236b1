"""Individual load steps, exposed separately so that each step's output can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from cupel import schemas
from cupel.analytics import history, raw_quality
from cupel.dates import build_date_spine, date_range
from cupel.functions.documents import parse_json_strict, serialize_json
from cupel.functions.expressions import hash_bucket, aliased_columns, text_array
from cupel.functions.numbers import try_parse_int
from cupel.functions.paths import app_of_path, segment_of_app
from cupel.functions.reports import segment_label
from cupel.functions.text import fold_ascii
from cupel.functions.times import format_load_date, parse_load_date
from cupel.jobs.load import publish
from cupel.operators import validation
from cupel.operators.conform import add_missing_columns
from cupel.operators.merge import fill_from_history, merge_with_history
from cupel.operators.standardize import prepare_batch, standardize
from cupel.plans import sql
from cupel.plans.history import HISTORY_SIZE_PROFILE_SQL
from cupel.plans.load import MERGE_WITH_HISTORY_SQL
from cupel.plans.quality import QUALITY_CHECKS_SQL, VALIDATE_AND_SPLIT_SQL
from cupel.plans.sandbox import (
    FIRST_DATE,
    REPORT_DATE,
    create_lake,
    create_dated_table,
    save_as_dated_table,
)
from cupel.plans.storage import (
    CONFORM_TO_SCHEMA_SQL,
    PATH_LINEAGE_SQL,
    READ_BRONZE_FOLDERS_SQL,
    TYPED_REVIEW,
)
from cupel.schemas import REVIEW_FIELDS
from cupel.sources.dated_table import HISTORY_DEFAULTS
from cupel.sources.scratch import cached
from cupel.sources.tables import read_table

# Reading


def scan_daily_partition(
    spark: SparkSession, folder: str, run_date: str = FIRST_DATE, segment: str = "pf"
) -> DataFrame:
    """Read the raw files for one load date across all apps in a segment."""
    raw_df = create_lake(spark, folder, "bronze").bronze.read([run_date], [segment])
    return raw_df.select(*schemas.RAW_FILE.names, "app")


SCAN_DAILY_PARTITION_SQL = f"""
    SELECT * EXCLUDE (segmento, odate) FROM ({READ_BRONZE_FOLDERS_SQL})
    WHERE odate = '{FIRST_DATE}' AND segmento = 'pf'"""


def union_segments(
    spark: SparkSession, folder: str, run_date: str = FIRST_DATE
) -> DataFrame:
    """Union the raw files of all available segments for one load date, keeping duplicates."""
    raw_df = create_lake(spark, folder, "bronze").bronze.read([run_date])
    return raw_df.select(*schemas.RAW_FILE.names, "app", "segmento")


UNION_SEGMENTS_SQL = f"""
    SELECT * EXCLUDE (odate) FROM ({READ_BRONZE_FOLDERS_SQL}) WHERE odate = '{FIRST_DATE}'"""


def scan_optional_source(
    spark: SparkSession,
    folder: str,
    first_date: str = FIRST_DATE,
    last_date: str = REPORT_DATE,
) -> DataFrame:
    """Count rows per load date and segment. A missing source yields 0 instead of an error."""
    dates = date_range(first_date, last_date)
    raw_df = create_lake(spark, folder, "bronze").bronze.read(dates)
    counts_df = raw_df.groupBy("odate", "segmento").agg(
        *aliased_columns(row_count="count(*)")
    )
    segment_cols = aliased_columns(segmento=f"explode({text_array(schemas.SEGMENTS)})")
    spine_df = build_date_spine(spark, dates).select("odate", *segment_cols)
    return spine_df.join(counts_df, ["odate", "segmento"], "left").fillna(0)


SCAN_OPTIONAL_SOURCE_SQL = f"""
    SELECT odate, segmento, count(app) AS row_count
    FROM (
        SELECT odate, unnest(['pf', 'pj']) AS segmento
        FROM (SELECT unnest({date_range(FIRST_DATE, REPORT_DATE)}) AS odate)
    ) LEFT JOIN ({READ_BRONZE_FOLDERS_SQL}) USING (odate, segmento)
    GROUP BY odate, segmento"""


def scan_prior_partitions(
    spark: SparkSession, folder: str, run_date: str = FIRST_DATE
) -> DataFrame:
    """Read the silver partitions before `run_date` as history. Other partitions are pruned."""
    return (
        create_lake(spark, folder, "silver").silver.read_before(run_date).drop("odate")
    )


SCAN_PRIOR_PARTITIONS_SQL = f"""
    SELECT id, {sql.REVIEW_COLUMNS_SQL}, segmento, historical_data FROM silver_reviews
    WHERE odate < '{FIRST_DATE}'"""


def scan_empty_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all raw reviews with a nonexistent silver table, which is read as empty."""
    batch_df = prepare_batch(read_table(spark, folder, "bronze_reviews"))
    return merge_with_history(batch_df, create_lake(spark, folder).silver.read())


SCAN_EMPTY_FALLBACK_SQL = sql.build_merge_query(
    sql.BATCH, "SELECT * FROM silver_reviews WHERE false"
)


def app_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the app name from each raw file path."""
    files_df = read_table(spark, folder, "bronze_files")
    return files_df.select("file_path", *aliased_columns(app=app_of_path("file_path")))


APP_FROM_PATH_SQL = f"SELECT file_path, app FROM ({PATH_LINEAGE_SQL})"


def segment_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the segment from each raw file path, defaulting to an empty string."""
    segment_cols = aliased_columns(segmento=segment_of_app("app", otherwise="''"))
    return app_from_path(spark, folder).select("file_path", *segment_cols)


SEGMENT_FROM_PATH_SQL = f"SELECT file_path, segmento FROM ({PATH_LINEAGE_SQL})"


def load_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw row's `odate` as a date and format its `landed_at` as a load date."""
    date_cols = aliased_columns(
        load_date=parse_load_date("odate"), landed_odate=format_load_date("landed_at")
    )
    return read_table(spark, folder, "bronze_reviews").select("id", "odate", *date_cols)


LOAD_DATE_SQL = f"""
    SELECT id, odate, {sql.load_date("odate")} AS load_date,
           strftime(landed_at, '%Y%m%d') AS landed_odate
    FROM bronze_reviews"""


# Standardizing


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw comment with its ASCII-folded form."""
    raw_df = read_table(spark, folder, "bronze_reviews")
    return raw_df.select(
        "id", "comment", *aliased_columns(folded=fold_ascii("comment"))
    )


NORMALIZE_TEXT_SQL = (
    f"SELECT id, comment, {sql.fold_to_ascii('comment')} AS folded FROM bronze_reviews"
)


def project_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Project raw rows to the standard columns, using an empty string for unknown segments."""
    raw_df = read_table(spark, folder, "bronze_reviews")
    return standardize(
        raw_df.select(
            "*", *aliased_columns(segmento=segment_of_app("app", otherwise="''"))
        )
    )


PROJECT_REVIEWS_SQL = f"""
    SELECT id, cpf, customer_id, age, if({sql.IN_SEGMENT}, right(app, 2), '') AS segmento, app, os,
           os_version, country, app_version, rating, votes_count, timestamp,
           {sql.fold_to_ascii("comment")} AS comment
    FROM bronze_reviews"""


def backfill_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add the columns missing from the legacy reviews, filled with default values."""
    legacy_df = read_table(spark, folder, "legacy_reviews").select(
        "id", *REVIEW_FIELDS, "odate"
    )
    return add_missing_columns(legacy_df, HISTORY_DEFAULTS)


BACKFILL_COLUMNS_SQL = f"""
    SELECT id, {sql.REVIEW_COLUMNS_SQL}, odate, 'NA' AS segmento, NULL::VARCHAR AS response FROM legacy_reviews"""


def lenient_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct string in the legacy numeric fields with its parsed integer and count."""
    legacy_df = read_table(spark, folder, "legacy_reviews")
    grouped = legacy_df.selectExpr(
        "explode(array(age, rating, votes_count)) AS text"
    ).groupBy("text")
    return grouped.agg(
        *aliased_columns(value=try_parse_int("text"), occurrences="count(*)")
    )


LENIENT_CAST_SQL = f"""
    SELECT text, {sql.parse_integer("text")} AS value, count(*) AS occurrences
    FROM (SELECT unnest([age, rating, votes_count]) AS text FROM legacy_reviews) GROUP BY text"""


# Merging


def salt_bucket(spark: SparkSession, folder: str, buckets: int = 10) -> DataFrame:
    """Assign each raw row a uniform, deterministic salt bucket, shared by its duplicates."""
    raw_df = read_table(spark, folder, "bronze_reviews")
    return raw_df.select(
        "odate",
        "id",
        "cpf",
        *aliased_columns(bucket=hash_bucket(["odate", "id"], buckets)),
    )


def join_history_salted(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join incoming reviews with the apps each person has already reviewed."""
    raw_df = read_table(spark, folder, "bronze_reviews")
    return history.join_reviewed_apps(
        raw_df, read_table(spark, folder, "silver_reviews")
    )


JOIN_HISTORY_SALTED_SQL = """
    SELECT cpf, id, odate, app, old_app, old_rows
    FROM (SELECT DISTINCT cpf, id, odate, app FROM bronze_reviews) FULL JOIN (
        SELECT cpf, app AS old_app, count(*) AS old_rows FROM silver_reviews GROUP BY ALL
    ) USING (cpf)"""


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct pairs of incoming and published versions of each review, flagging changes."""
    batch_df = prepare_batch(read_table(spark, folder, "bronze_reviews"))
    return history.version_pairs(batch_df, read_table(spark, folder, "silver_reviews"))


DISTINCT_PAIRS_SQL = f"""
    SELECT DISTINCT id, {sql.format_per_field("n.{} AS new_{}")}, {sql.format_per_field("o.{} AS old_{}")},
           coalesce({sql.reviews_differ("n", "o")}, false) AS changed
    FROM ({sql.BATCH}) n JOIN silver_reviews o USING (id)"""


def snapshot_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Build history entries from the published versions that differ from a redelivered review."""
    batch_df = prepare_batch(read_table(spark, folder, "bronze_reviews"))
    return history.version_snapshots(
        batch_df, read_table(spark, folder, "silver_reviews")
    )


SNAPSHOT_STRUCT_SQL = f"""
    SELECT DISTINCT id, n.odate, {sql.build_snapshot("o", "n.segmento")} AS snapshot
    FROM ({sql.BATCH}) n JOIN silver_reviews o USING (id) WHERE {sql.reviews_differ("n", "o")}"""


def merge_survivor(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest incoming row per id, filling nulls from the person's latest published review."""
    raw_df = read_table(spark, folder, "bronze_reviews")
    return fill_from_history(raw_df, read_table(spark, folder, "silver_reviews"))


MERGE_SURVIVOR_SQL = (
    f"SELECT * EXCLUDE (historical_data) FROM ({MERGE_WITH_HISTORY_SQL})"
)


def collect_history(spark: SparkSession, folder: str) -> DataFrame:
    """For each incoming review, collect the same person's published reviews that differ from it."""
    batch_df = prepare_batch(read_table(spark, folder, "bronze_reviews"))
    merged_df = merge_with_history(
        batch_df, read_table(spark, folder, "silver_reviews"), fill_gaps=False
    )
    return merged_df.select("id", "historical_data")


COLLECT_HISTORY_SQL = f"SELECT id, historical_data FROM ({MERGE_WITH_HISTORY_SQL})"


def estimate_table_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver row count and text size in megabytes, including embedded history."""
    profile_df = history.history_size_profile(
        read_table(spark, folder, "silver_reviews")
    )
    return profile_df.agg(
        *aliased_columns(row_count="sum(row_count)", size_mb="max(cumulative_mb)")
    ).fillna(0)


ESTIMATE_TABLE_SIZE_SQL = f"""
    SELECT coalesce(sum(row_count), 0)::BIGINT AS row_count,
           coalesce(sum(row_bytes + history_bytes) / 1048576, 0) AS size_mb
    FROM ({HISTORY_SIZE_PROFILE_SQL})"""


# Validating


def filter_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows in which all nine review fields are non-null."""
    return validation.filter_complete_rows(read_table(spark, folder, "bronze_reviews"))


FILTER_VALID_ROWS_SQL = f"SELECT * FROM bronze_reviews WHERE {sql.IS_COMPLETE}"


def filter_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows with at least one null review field."""
    return validation.filter_incomplete_rows(
        read_table(spark, folder, "bronze_reviews")
    )


FILTER_INVALID_ROWS_SQL = f"SELECT * FROM bronze_reviews WHERE NOT {sql.IS_COMPLETE}"


def _run_check(spark: SparkSession, folder: str, name: str) -> DataFrame:
    raw_df = read_table(spark, folder, "bronze_reviews")
    return validation.run_checks(raw_df, within=["odate"], checks=[name])


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate ids per raw load date, reporting code 409 if any are found."""
    return _run_check(spark, folder, "duplicate_check")


CHECK_DUPLICATES_SQL = (
    f"SELECT * FROM ({QUALITY_CHECKS_SQL}) WHERE check_name = 'duplicate_check'"
)


def check_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per critical column and raw load date, reporting code 400 if any are found."""
    return _run_check(spark, folder, "null_check")


CHECK_NULLS_SQL = (
    f"SELECT * FROM ({QUALITY_CHECKS_SQL}) WHERE check_name = 'null_check'"
)


def check_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-numeric ratings per raw load date, reporting code 400 if any are found."""
    return _run_check(spark, folder, "type_consistency_check")


CHECK_NUMERIC_SQL = f"""
    SELECT * FROM ({QUALITY_CHECKS_SQL}) WHERE check_name = 'type_consistency_check'"""


def rows_with_duplicate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw rows whose id is duplicated within a load date."""
    raw_df = read_table(spark, folder, "bronze_reviews")
    return validation.find_duplicate_rows(raw_df, within=["odate"])


ROWS_WITH_DUPLICATE_KEY_SQL = """
    SELECT * FROM bronze_reviews QUALIFY count(id) OVER (PARTITION BY odate, id) > 1"""


def union_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row rejected for a null or a duplicate id once, with all its reasons."""
    raw_df = read_table(spark, folder, "bronze_reviews").select(
        "odate", "id", *REVIEW_FIELDS
    )
    return validation.with_rejection_reasons(raw_df, within=["odate"]).filter(
        "size(reasons) > 0"
    )


UNION_REJECTS_SQL = f"""
    SELECT * EXCLUDE (zone) FROM ({VALIDATE_AND_SPLIT_SQL}) WHERE zone = 'invalid'"""


def subtract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows that have no rejection reasons."""
    raw_df = read_table(spark, folder, "bronze_reviews").select(
        "odate", "id", *REVIEW_FIELDS
    )
    return (
        validation.with_rejection_reasons(raw_df, within=["odate"])
        .filter("size(reasons) = 0")
        .drop("reasons")
    )


SUBTRACT_REJECTS_SQL = f"""
    SELECT odate, id, {sql.REVIEW_COLUMNS_SQL} FROM bronze_reviews
    EXCEPT SELECT * EXCLUDE (reasons) FROM ({UNION_REJECTS_SQL})"""


# Writing


def write_dated_partition(
    spark: SparkSession,
    folder: str,
    run_date: str = FIRST_DATE,
    compression: str = "snappy",
) -> DataFrame:
    """Cast the legacy reviews to a typed schema, write them to one partition and read them back."""
    target = create_dated_table(spark, TYPED_REVIEW, compression=compression)
    target.save(read_table(spark, folder, "legacy_reviews"), run_date)
    return target.read()


WRITE_DATED_PARTITION_SQL = f"""
    SELECT * REPLACE ('{FIRST_DATE}' AS odate) FROM ({CONFORM_TO_SCHEMA_SQL})"""


def overwrite_partition(
    spark: SparkSession, folder: str, run_date: str = FIRST_DATE
) -> DataFrame:
    """Overwrite only the `run_date` quarantine partition with that date's incomplete raw rows."""
    quarantine_df = read_table(spark, folder, "quarantine_reviews")
    target = save_as_dated_table(quarantine_df.drop("historical_data"))
    batch_df = prepare_batch(read_table(spark, folder, "bronze_reviews"))
    target.save(
        validation.filter_incomplete_rows(
            batch_df.filter(batch_df["odate"] == run_date)
        ),
        run_date,
    )
    return target.read()


OVERWRITE_PARTITION_SQL = f"""
    SELECT id, {sql.REVIEW_COLUMNS_SQL}, segmento, odate FROM quarantine_reviews WHERE odate <> '{FIRST_DATE}'
    UNION ALL BY NAME
    SELECT * FROM ({sql.BATCH}) WHERE odate = '{FIRST_DATE}' AND NOT {sql.IS_COMPLETE}"""


def write_valid_and_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the standardized raw rows, unmerged, to silver and quarantine, and read both back."""
    lake = create_lake(spark, folder)
    batch_df = prepare_batch(read_table(spark, folder, "bronze_reviews"))
    empty_history = (
        f"CAST(array() AS {schemas.SILVER['historical_data'].dataType.simpleString()})"
    )
    with cached(
        batch_df.select("*", *aliased_columns(historical_data=empty_history))
    ) as cached_df:
        publish(lake, cached_df, dates=())
    return lake.read_zones().select("zone", *batch_df.columns)


WRITE_VALID_AND_QUARANTINE_SQL = f"SELECT {sql.ZONE} AS zone, * FROM ({sql.BATCH})"


# Reporting


def validity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of complete and incomplete raw rows per load date."""
    return raw_quality.validity_summary(
        read_table(spark, folder, "bronze_reviews"), ["odate"]
    )


VALIDITY_SUMMARY_SQL = f"""
    SELECT odate, count(*) AS total_records, count(*) FILTER ({sql.IS_COMPLETE}) AS valid_count,
           100 * valid_count / total_records AS valid_percentage,
           total_records - valid_count AS invalid_count,
           100 * invalid_count / total_records AS invalid_percentage
    FROM bronze_reviews GROUP BY odate"""


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct segments per silver load date, formatted as a run report label."""
    label_cols = aliased_columns(
        type_client=segment_label("collect_set(coalesce(segmento, 'UNKNOWN'))")
    )
    return read_table(spark, folder, "silver_reviews").groupBy("odate").agg(*label_cols)


SEGMENT_SUMMARY_SQL = """
    SELECT odate, string_agg(DISTINCT label, ',' ORDER BY label) AS type_client
    FROM (SELECT odate, upper(coalesce(segmento, 'UNKNOWN')) AS label FROM silver_reviews)
    GROUP BY odate"""


def report_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each run's validation results to JSON and parse them back, returning both forms."""
    runs_df = read_table(spark, folder, "job_runs").filter(
        "validation_results IS NOT NULL"
    )
    parsed = parse_json_strict("document", schemas.VALIDATION_RESULTS)
    round_trip_cols = aliased_columns(
        document=serialize_json("validation_results"), parsed=parsed
    )
    return runs_df.select("run_id", *round_trip_cols)


REPORT_JSON_SQL = """
    SELECT run_id, to_json(validation_results)::VARCHAR AS document, validation_results AS parsed
    FROM job_runs WHERE validation_results IS NOT NULL"""
