"""Queries that read, write and maintain the data lake zones."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructType

from cupel import schemas
from cupel.analytics import deliveries, persons
from cupel.dates import date_range
from cupel.jobs import current, purge, rebuild, repair, replay, sampling
from cupel.operators.conform import align_to_schema
from cupel.plans import sql
from cupel.plans.sandbox import (
    FIRST_DATE,
    REPORT_DATE,
    create_lake,
    create_dated_table,
    save_as_dated_table,
)
from cupel.schemas import REVIEW_FIELDS
from cupel.sources.dated_table import read_history
from cupel.sources.scratch import new_scratch_path
from cupel.sources.tables import read_table

TYPED_REVIEW = schemas.build_schema(
    "id",
    "cpf",
    "app",
    age=IntegerType(),
    rating=IntegerType(),
    votes_count=IntegerType(),
    timestamp=StringType(),
    odate=StringType(),
)


def read_bronze_folders(
    spark: SparkSession,
    folder: str,
    first_date: str = FIRST_DATE,
    last_date: str = REPORT_DATE,
) -> DataFrame:
    """Read both segments' raw files for a date range, deriving app, segment and date from paths."""
    raw_df = create_lake(spark, folder, "bronze").bronze.read(
        date_range(first_date, last_date)
    )
    return raw_df.select(*schemas.RAW_FILE.names, "app", "segmento", "odate")


READ_BRONZE_FOLDERS_SQL = f"""
    SELECT {sql.format_per_field("{}", schemas.RAW_FILE.names)}, app, right(app, 2) AS segmento, odate
    FROM bronze_reviews
    WHERE {sql.IN_SEGMENT} AND odate IN {tuple(date_range(FIRST_DATE, REPORT_DATE))}"""


def path_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the app, segment, load date and arrival delay of each file in the raw inventory."""
    return deliveries.path_lineage(read_table(spark, folder, "bronze_files"))


PATH_LINEAGE_SQL = f"""
    WITH located AS (
        SELECT *, string_split(file_path, '/') AS pieces,
               list_filter(range(2, len(pieces)), lambda i: pieces[i] LIKE 'odate=%')[1] AS place,
               coalesce(pieces[place - 1], '') AS written, pieces[place][7:] AS odate,
               regexp_full_match(written, '([^%]|%[0-9A-Fa-f]{{2}})*') AS is_escaped
        FROM bronze_files
    )
    SELECT file_path, coalesce(if(is_escaped, try(url_decode(written)), NULL), written) AS app,
           if({sql.IN_SEGMENT}, right(app, 2), '') AS segmento,
           {sql.load_date("odate")} AS load_date,
           (modified_at::DATE - load_date)::INTEGER AS days_late
    FROM located"""


def source_availability(
    spark: SparkSession,
    folder: str,
    first_date: str = "20250201",
    last_date: str = REPORT_DATE,
) -> DataFrame:
    """Report whether each app's raw source is present, empty or missing on each load date."""
    files_df = read_table(spark, folder, "bronze_files")
    return deliveries.source_availability(files_df, date_range(first_date, last_date))


SOURCE_AVAILABILITY_SQL = f"""
    WITH files AS (
        SELECT *, pieces[-3] AS app, pieces[-2][7:] AS odate,
               pieces[-1] LIKE '%.parquet' AND pieces[-1][1] NOT IN ('_', '.') AND size_bytes > 0
                   AS is_data
        FROM (SELECT *, string_split(file_path, '/') AS pieces FROM bronze_files)
        WHERE len(pieces) > 3 AND regexp_full_match(pieces[-2], 'odate=[0-9]{{8}}')
          AND {sql.IN_SEGMENT}
    ), days AS (
        SELECT app, strftime(
            unnest(generate_series(DATE '2025-02-01', DATE '2025-04-08', INTERVAL 1 DAY)), '%Y%m%d'
        ) AS odate
        FROM (SELECT DISTINCT app FROM files)
    )
    SELECT app, odate,
           CASE bool_or(is_data) WHEN true THEN 'present' WHEN false THEN 'empty' ELSE 'missing' END
               AS status,
           count(*) FILTER (is_data) AS data_files,
           coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
           count(*) FILTER (NOT is_data) AS other_files,
           max(modified_at) FILTER (is_data) AS last_landed_at
    FROM days LEFT JOIN files USING (app, odate) GROUP BY app, odate"""


def read_history_with_defaults(
    spark: SparkSession, folder: str, run_date: str = FIRST_DATE
) -> DataFrame:
    """Read all history before `run_date` from the current and legacy silver tables."""
    table_names = ("silver_reviews", "legacy_reviews")
    return read_history(
        [save_as_dated_table(read_table(spark, folder, name)) for name in table_names],
        run_date,
    )


READ_HISTORY_WITH_DEFAULTS_SQL = f"""
    SELECT id, {sql.REVIEW_COLUMNS_SQL}, segmento, NULL::VARCHAR AS response
    FROM silver_reviews WHERE odate < '{FIRST_DATE}'
    UNION ALL
    SELECT id, {sql.REVIEW_COLUMNS_SQL}, 'NA', NULL FROM legacy_reviews WHERE odate < '{FIRST_DATE}'"""


def write_dated_table(
    spark: SparkSession, folder: str, load_date: str = "20250402"
) -> DataFrame:
    """Overwrite one partition in a copy of silver with all raw rows and return the whole table."""
    silver_df = read_table(spark, folder, "silver_reviews")
    target = save_as_dated_table(silver_df.select("id", *REVIEW_FIELDS, "odate"))
    target.save(read_table(spark, folder, "bronze_reviews"), load_date)
    return target.read()


WRITE_DATED_TABLE_SQL = f"""
    SELECT id, {sql.REVIEW_COLUMNS_SQL}, odate FROM silver_reviews WHERE odate <> '20250402'
    UNION ALL
    SELECT id, {sql.format_per_field("{}::VARCHAR")}, '20250402' FROM bronze_reviews"""


def conform_to_schema(
    spark: SparkSession, folder: str, schema: StructType = TYPED_REVIEW
) -> DataFrame:
    """Cast the string-typed legacy reviews to `schema`. Invalid numbers become null."""
    return align_to_schema(read_table(spark, folder, "legacy_reviews"), schema)


CONFORM_TO_SCHEMA_SQL = f"""
    SELECT id, cpf, app, {sql.parse_integer("age")} AS age, {sql.parse_integer("rating")} AS rating,
           {sql.parse_integer("votes_count")} AS votes_count, timestamp, odate
    FROM legacy_reviews"""


def migrate_legacy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the legacy reviews to the current silver schema and read them back."""
    target = create_dated_table(spark, schemas.SILVER)
    repair.migrate_legacy(read_table(spark, folder, "legacy_reviews"), target)
    return target.read()


MIGRATE_LEGACY_HISTORY_SQL = f"""
    SELECT id, {sql.REVIEW_COLUMNS_SQL}, 'NA' AS segmento,
           list_transform(
               list_filter(entries, lambda e, i: list_position(entries, e) = i),
               lambda e: {sql.build_snapshot("e", "e.segmento")}
           ) AS historical_data,
           odate
    FROM (
        SELECT *, coalesce(list_filter(flatten(historical_data), lambda e: e IS NOT NULL), [])
            AS entries
        FROM legacy_reviews)"""


def repair_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a stored copy of silver in place and read it back."""
    lake = create_lake(spark, folder, "silver")
    repair.repair_silver(lake.silver, lake.quarantine)
    return lake.silver.read().select(
        "id", "odate", *REVIEW_FIELDS, "segmento", "historical_data"
    )


REPAIR_SILVER_SQL = f"""
    WITH kept AS (
        SELECT * REPLACE (coalesce(segmento, if({sql.IN_SEGMENT}, right(app, 2), 'NA')) AS segmento)
        FROM silver_reviews WHERE id IS NOT NULL
    ), entries AS (
        SELECT DISTINCT id, odate, segmento, {sql.format_per_field("entry.{}")}
        FROM (SELECT id, odate, segmento, unnest(historical_data) AS entry FROM kept)
        WHERE entry IS NOT NULL
    ), histories AS (
        SELECT id, odate,
               list({sql.build_snapshot("e", "e.segmento")}
                    ORDER BY timestamp NULLS FIRST, {sql.format_per_field("{} NULLS FIRST")}) AS tidy
        FROM entries e GROUP BY id, odate
    )
    SELECT id, odate, {sql.REVIEW_COLUMNS_SQL}, segmento, coalesce(tidy, []) AS historical_data
    FROM kept LEFT JOIN histories USING (id, odate)"""


def rebuild_silver_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the history in a copy of silver from current and legacy data, and read it back."""
    silver_table = create_lake(spark, folder, "silver").silver
    rebuild.rebuild_history(silver_table, read_table(spark, folder, "legacy_reviews"))
    return silver_table.read().select(
        "id", "odate", *REVIEW_FIELDS, "segmento", "historical_data"
    )


REBUILD_SILVER_HISTORY_SQL = f"""
    WITH sources AS (
        SELECT s.id, s.odate, {sql.format_per_field("o.{}")}
        FROM silver_reviews s JOIN (
            SELECT odate, {sql.REVIEW_COLUMNS_SQL} FROM silver_reviews
            UNION SELECT odate, {sql.REVIEW_COLUMNS_SQL} FROM legacy_reviews
        ) o ON o.cpf = s.cpf AND o.odate < s.odate
        UNION
        SELECT id, odate, {sql.format_per_field("entry.{}")}
        FROM (SELECT id, odate, unnest(historical_data) AS entry FROM silver_reviews)
        WHERE entry IS NOT NULL
    ), histories AS (
        SELECT id, odate,
               list({sql.build_snapshot("o", "s.segmento")}
                    ORDER BY o.timestamp NULLS FIRST, {sql.format_per_field("o.{} NULLS FIRST")}) AS entries
        FROM silver_reviews s JOIN sources o USING (id, odate)
        WHERE {sql.reviews_differ("s", "o")} GROUP BY id, odate
    )
    SELECT id, odate, {sql.REVIEW_COLUMNS_SQL}, segmento,
           if(id IS NULL, historical_data, coalesce(entries, [])) AS historical_data
    FROM silver_reviews LEFT JOIN histories USING (id, odate)"""


def purge_inactive_persons(
    spark: SparkSession, folder: str, cut_off: str = "20250301"
) -> DataFrame:
    """Purge inactive persons from copies of all three zones and return the remaining rows."""
    zones = ("silver", "quarantine", "legacy")
    tables = {
        zone: save_as_dated_table(read_table(spark, folder, f"{zone}_reviews"))
        for zone in zones
    }
    raw_df = read_table(spark, folder, "bronze_reviews")
    purge.purge_inactive_persons(list(tables.values()), raw_df, cut_off)

    def read_remaining_rows(zone: str) -> DataFrame:
        entries_expr = f"array_compact({purge.history_entries(tables[zone])})"
        count_expr = f"coalesce(array_size({entries_expr}), 0) AS history_count"
        df = tables[zone].read()
        return df.selectExpr(
            f"'{zone}' AS zone", "odate", "id", *REVIEW_FIELDS, count_expr
        )

    return reduce(DataFrame.union, map(read_remaining_rows, zones))


PURGE_INACTIVE_PERSONS_SQL = f"""
    WITH stored AS MATERIALIZED (
        SELECT row_number() OVER () AS number, * FROM (
            SELECT 'silver' AS zone, * FROM silver_reviews
            UNION ALL BY NAME SELECT 'quarantine' AS zone, * FROM quarantine_reviews
            UNION ALL BY NAME
            SELECT 'legacy' AS zone, * REPLACE (flatten(historical_data) AS historical_data)
            FROM legacy_reviews)
    ), active AS (
        SELECT cpf FROM (FROM stored UNION ALL BY NAME SELECT cpf, odate FROM bronze_reviews)
        WHERE odate >= '20250301'
    ), counts AS (
        SELECT number, count(*) AS entries
        FROM (SELECT number, unnest(historical_data) AS entry FROM stored)
        WHERE entry IS NOT NULL AND (entry.cpf IS NULL OR entry.cpf IN (FROM active))
        GROUP BY number
    )
    SELECT zone, odate, id, {sql.REVIEW_COLUMNS_SQL}, coalesce(entries, 0)::INTEGER AS history_count
    FROM stored LEFT JOIN counts USING (number) WHERE cpf IS NULL OR cpf IN (FROM active)"""


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay a stored copy of quarantine against silver and return each row's outcome."""
    lake = create_lake(spark, folder, "silver", "quarantine")
    outcomes_df = replay.replay_quarantine(
        lake.silver, lake.quarantine, new_scratch_path(spark, "replay")
    )
    return outcomes_df.select("outcome", "odate", "id", *REVIEW_FIELDS, "segmento")


QUARANTINE_REPLAY_SQL = f"""
    WITH donors AS (
        SELECT * FROM silver_reviews
        QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY {sql.LATEST_FIRST}) = 1
    ), checked AS (
        SELECT *, EXISTS (SELECT 1 FROM silver_reviews s WHERE s.id = q.id AND s.odate >= q.odate)
            AS is_published
        FROM quarantine_reviews q
    )
    SELECT CASE WHEN is_published THEN 'superseded'
                WHEN q.id IS NOT NULL
                 AND {sql.format_per_field("coalesce(q.{}, d.{}) IS NOT NULL", separator=" AND ")}
                THEN 'promoted' ELSE 'kept' END AS outcome,
           q.odate, q.id, {sql.format_per_field("if(outcome = 'promoted', coalesce(q.{}, d.{}), q.{}) AS {}")},
           q.segmento
    FROM checked q LEFT JOIN donors d ON q.cpf = d.cpf"""


def current_reviews_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a current reviews table from silver, upsert the raw reviews and read it back."""
    target = current.current_reviews_table(spark, new_scratch_path(spark, "current"))
    current.seed_current_reviews(target, read_table(spark, folder, "silver_reviews"))
    current.upsert_current_reviews(target, read_table(spark, folder, "bronze_reviews"))
    return target.read()


CURRENT_REVIEWS_UPSERT_SQL = f"""
    WITH offered AS (
        SELECT id, {sql.REVIEW_COLUMNS_SQL}, odate, false AS is_raw FROM silver_reviews
        UNION ALL
        SELECT id, {sql.REVIEW_COLUMNS_SQL}, odate, true FROM ({sql.BATCH}) WHERE {sql.IS_COMPLETE}
    )
    SELECT id, {sql.REVIEW_COLUMNS_SQL}, odate,
           CASE WHEN bool_and(is_raw) OVER (PARTITION BY id) THEN 'inserted'
                WHEN is_raw THEN 'updated' ELSE 'kept' END AS action
    FROM offered WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY odate DESC, is_raw DESC, {sql.LATEST_FIRST}) = 1"""


def sample_persons_for_pre(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Copy a sample of persons to a new lake and count the copied rows per person."""
    raw_df = read_table(spark, folder, "bronze_reviews")
    silver_df = read_table(spark, folder, "silver_reviews")
    target = create_lake(spark, folder)
    sampling.copy_sample(raw_df, silver_df, target, fraction, seed)
    return persons.rows_per_person(
        target.bronze.read_everything(), target.silver.read()
    )
