"""DuckDB SQL fragments shared by multiple queries."""

from collections.abc import Iterable

from cupel.schemas import CRITICAL_FIELDS, REVIEW_FIELDS


def format_per_field(
    template: str, fields: Iterable[str] = REVIEW_FIELDS, separator: str = ", "
) -> str:
    """Render `template` for each field, replacing every `{}` with its name, and join the results."""
    return separator.join(template.replace("{}", field) for field in fields)


REVIEW_COLUMNS_SQL = format_per_field("{}")
IS_COMPLETE = "(" + format_per_field("{} IS NOT NULL", separator=" AND ") + ")"
HAS_CRITICAL_NULL = "(" + format_per_field("{} IS NULL", CRITICAL_FIELDS, " OR ") + ")"
ZONE = f"CASE WHEN id IS NOT NULL AND {IS_COMPLETE} THEN 'silver' ELSE 'quarantine' END"
IN_SEGMENT = "right(app, 3) IN ('_pf', '_pj')"
LATEST_FIRST = format_per_field("{} DESC NULLS LAST", ("timestamp", *REVIEW_FIELDS))


def fold_to_ascii(expr: str) -> str:
    """Fold text to uppercase ASCII. DuckDB lacks NFKD, so only common compatibility characters are mapped."""
    normalized = (
        f"translate(strip_accents({expr}), 'ªºøØ‘’“”–ＡＰ\u00a0', 'aooO''''\"\"-AP ')"
    )
    ligatures = {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ﬁ": "fi"}
    for character, replacement in (ligatures | {"—": "--", "…": "..."}).items():
        normalized = f"replace({normalized}, '{character}', '{replacement}')"
    return rf"upper(regexp_replace({normalized}, '[^\x00-\x7f]', '', 'g'))"


def parse_double(expr: str) -> str:
    """Parse a plain decimal string as a double, or null if invalid."""
    is_decimal = rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')"
    return f"CASE WHEN {is_decimal} THEN TRY_CAST({expr} AS DOUBLE) END"


def parse_integer(expr: str) -> str:
    """Parse a plain decimal string and truncate it to a 32-bit integer, or null if invalid."""
    return f"TRY_CAST(trunc({parse_double(expr)}) AS INTEGER)"


def parse_iso_timestamp(expr: str) -> str:
    """Parse an ISO 8601 string as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?"
    parsed = f"TRY_CAST(rtrim({expr}, 'Z') AS TIMESTAMP)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def load_date(expr: str) -> str:
    """Parse a `yyyyMMdd` string as a date, or null if invalid."""
    parsed = f"try_strptime({expr}, '%Y%m%d')::DATE"
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN {parsed} END"


def seconds_between(start: str, end: str) -> str:
    """Compute the difference between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def matching_field_names(template: str, fields: Iterable[str] = REVIEW_FIELDS) -> str:
    """List the names of the fields that satisfy the predicate in `template`."""
    names = format_per_field(f"CASE WHEN {template} THEN '{{}}' END", fields)
    return f"list_filter([{names}], lambda name: name IS NOT NULL)"


def reviews_differ(left: str, right: str) -> str:
    """Check whether the reviews in two aliased tables differ, comparing ratings numerically."""
    string_fields = [field for field in REVIEW_FIELDS if field != "rating"]
    ratings_differ = (
        f"{parse_double(f'{left}.rating')} <> {parse_double(f'{right}.rating')}"
    )
    return f"({format_per_field(f'{left}.{{}} <> {right}.{{}}', string_fields, ' OR ')} OR {ratings_differ})"


def build_snapshot(review_alias: str, segment: str) -> str:
    """Build a history entry struct from a review table alias and a segment expression."""
    template = f"{{}} := {review_alias}.{{}}"
    leading_fields = format_per_field(
        template, ("customer_id", "cpf", "app", "comment")
    )
    trailing_fields = format_per_field(
        template, ("rating", '"timestamp"', "app_version", "os_version", "os")
    )
    return f"struct_pack({leading_fields}, segmento := {segment}, {trailing_fields})"


BATCH = f"""
    SELECT odate, id, customer_id, cpf, app, rating::VARCHAR AS rating, timestamp,
           {fold_to_ascii("comment")} AS comment, app_version, os_version, os, right(app, 2) AS segmento
    FROM bronze_reviews WHERE {IN_SEGMENT}"""

CURRENT_REVIEWS = f"""
    SELECT *, CASE WHEN {parse_double("rating")} BETWEEN 1 AND 5 THEN {parse_double("rating")} END AS stars
    FROM silver_reviews WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY odate DESC) = 1"""


def build_merge_query(batch_sql: str, history_sql: str, join_key: str = "cpf") -> str:
    """Build a query that merges the latest row per non-null id in `batch_sql` with `history_sql`."""
    return f"""
    WITH incoming AS (
        SELECT * FROM ({batch_sql}) WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}) = 1
    ), published AS (
        SELECT DISTINCT {join_key} AS matched, {REVIEW_COLUMNS_SQL} FROM ({history_sql})
    ), donors AS (
        SELECT * FROM published
        QUALIFY row_number() OVER (PARTITION BY matched ORDER BY {LATEST_FIRST}) = 1
    ), changes AS (
        SELECT n.id,
               list({build_snapshot("o", "n.segmento")} ORDER BY o.timestamp, {format_per_field("o.{}")}) AS entries
        FROM incoming n JOIN published o ON n.{join_key} = o.matched
        WHERE {reviews_differ("n", "o")} GROUP BY n.id
    )
    SELECT n.id, {format_per_field("coalesce(n.{}, d.{}) AS {}")}, n.segmento,
           coalesce(c.entries, []) AS historical_data
    FROM incoming n
    LEFT JOIN donors d ON n.{join_key} = d.matched
    LEFT JOIN changes c ON n.id = c.id"""


def build_daily_load_query(
    run_date: str, history_sql: str | None = None, batch_sql: str = BATCH
) -> str:
    """Build a query for the output rows of one daily load, with their zone and load date."""
    history_sql = (
        history_sql or f"SELECT * FROM silver_reviews WHERE odate < '{run_date}'"
    )
    daily_sql = f"SELECT * FROM ({batch_sql}) WHERE odate = '{run_date}'"
    return f"""
    SELECT {ZONE} AS zone, '{run_date}' AS odate, * FROM (
        SELECT * FROM ({build_merge_query(daily_sql, history_sql)})
        UNION ALL
        SELECT id, {REVIEW_COLUMNS_SQL}, segmento, [] FROM ({daily_sql}) WHERE id IS NULL)"""


def build_multi_day_load_query(dates: list[str], batch_sql: str = BATCH) -> str:
    """Build a query for the output rows of consecutive daily loads run in sequence."""
    history_sql = (
        f"SELECT {REVIEW_COLUMNS_SQL} FROM silver_reviews WHERE odate < '{dates[0]}'"
    )
    ctes = [f"backlog AS MATERIALIZED ({batch_sql})"]
    for day in dates:
        ctes.append(
            f"day_{day} AS MATERIALIZED ({build_daily_load_query(day, history_sql, 'FROM backlog')})"
        )
        history_sql += f" UNION ALL SELECT {REVIEW_COLUMNS_SQL} FROM day_{day} WHERE zone = 'silver'"
    return f"WITH {', '.join(ctes)} {format_per_field('SELECT * FROM day_{}', dates, ' UNION ALL ')}"
