"""Data quality reports and load reconciliation for the raw and quarantine zones."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType

from cupel.functions.expressions import (
    all_present,
    comma_separated,
    literal,
    aliased_columns,
    true_condition_names,
    percentage,
    struct,
    text_array,
)
from cupel.functions.numbers import is_plain_decimal, try_parse_int
from cupel.functions.paths import has_segment
from cupel.functions.text import is_blank
from cupel.operators.joins import (
    lookup_join,
    bloom_prefilter,
    salted_lookup_join,
    subtract_all,
)
from cupel.operators.merge import get_latest_deliveries
from cupel.operators.ranking import first_n_rows
from cupel.operators.standardize import prepare_batch
from cupel.operators.validation import (
    filter_complete_rows,
    filter_incomplete_rows,
    find_duplicate_keys,
)
from cupel.schemas import REVIEW_FIELDS
from cupel.sources.scratch import materialize


def duplicate_id_rows(raw: DataFrame) -> DataFrame:
    """Return rows with a duplicate id, with per-id counts of copies, load dates and versions.

    A single version indicates exact redeliveries; multiple versions indicate edits or conflicts.
    """
    aggregations = aliased_columns(
        copies="count(*)",
        load_dates="count(DISTINCT odate)",
        versions=f"count(DISTINCT {struct(*REVIEW_FIELDS)})",
    )
    candidates = bloom_prefilter(
        raw.filter("id IS NOT NULL"), find_duplicate_keys(raw), ["id"]
    )
    candidates = materialize(
        candidates.select("id", "odate", *REVIEW_FIELDS), "repeated-ids"
    )
    duplicate_stats = candidates.groupBy("id").agg(*aggregations).filter("copies > 1")
    candidate_rows = candidates.select(
        "id", "odate", "app", "cpf", "rating", "timestamp"
    )
    return salted_lookup_join(candidate_rows, duplicate_stats, ["id"], "inner")


def non_numeric_ratings(zones: Mapping[str, DataFrame]) -> DataFrame:
    """Return each zone's rows whose rating cannot be parsed as an integer, with the reason."""
    failure_reason = f"""CASE
        WHEN rating IS NULL THEN 'null'
        WHEN {is_plain_decimal("rating")} THEN 'overflow'
        ELSE 'not_a_number' END"""
    invalid_dfs = (
        df.filter(f"{try_parse_int('rating')} IS NULL").select(
            *aliased_columns(zone=literal(zone)),
            "odate",
            "id",
            "app",
            "rating",
            *aliased_columns(problem=failure_reason),
        )
        for zone, df in zones.items()
    )
    return reduce(DataFrame.unionByName, invalid_dfs)


def column_profile(
    df: DataFrame, columns: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Compute null counts and exact distinct counts per group and column.

    String columns also get a blank count and a maximum length. All columns share one scan, and
    each distinct value is evaluated once.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
    value_exprs = {
        name: f"{name} + 0D" if column_types[name] == DoubleType() else name
        for name in columns
    }
    stack_args = comma_separated(
        f"{literal(name)}, CAST({value} AS STRING)"
        for name, value in value_exprs.items()
    )
    frequencies = (
        df.selectExpr(
            *within, f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
        )
        .groupBy(*within, "column_name", "value")
        .agg(*aliased_columns(copies="count(*)"))
    )
    string_columns = text_array(
        name for name in columns if column_types[name] == StringType()
    )
    is_string = f"array_contains({string_columns}, column_name)"
    null_count = "sum(IF(value IS NULL, copies, 0))"
    return frequencies.groupBy(*within, "column_name").agg(
        *aliased_columns(
            row_count="sum(copies)",
            null_count=null_count,
            null_percentage=percentage(null_count, "sum(copies)"),
            distinct_count="count(value)",
            blank_count=f"IF({is_string}, sum(IF({is_blank('value')}, copies, 0)), NULL)",
            max_length=f"IF({is_string}, max(length(value)), NULL)",
        )
    )


def load_reconciliation(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Count raw rows by load date and outcome. The six outcome counts sum to `landed`.

    A row is `skipped` if its app has no segment, `without_id` if its id is null, or `collapsed`
    if deduplicated in favor of a later delivery. The rest are `complete`, `rescued` (filled in
    from the customer's history) or `rejected`.
    """
    landed_counts = raw.groupBy("odate").agg(
        *aliased_columns(
            landed="count(*)",
            skipped=f"count_if(NOT {has_segment('app')})",
            without_id=f"count_if({has_segment('app')} AND id IS NULL)",
        )
    )
    is_complete = all_present(REVIEW_FIELDS)
    deduplicated_counts = (
        get_latest_deliveries(prepare_batch(raw, fold=False))
        .groupBy(
            "odate",
            *aliased_columns(
                is_complete=is_complete, cpf=f"IF({is_complete}, NULL, cpf)"
            ),
        )
        .agg(*aliased_columns(reviews="count(*)", deliveries="sum(deliveries)"))
    )
    first_seen = silver.groupBy("cpf").agg(*aliased_columns(known_since="min(odate)"))
    aggregations = aliased_columns(
        collapsed="sum(deliveries - reviews)",
        complete="sum(IF(is_complete, reviews, 0))",
        rescued="sum(IF(known_since < odate, reviews, 0))",
        rejected="sum(IF(is_complete OR known_since < odate, 0, reviews))",
    )
    outcome_counts = (
        lookup_join(deduplicated_counts, first_seen, ["cpf"])
        .groupBy("odate")
        .agg(*aggregations)
    )
    return landed_counts.join(outcome_counts, "odate", "left").fillna(0)


def unpublished_reviews(
    raw: DataFrame, silver: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return the raw review versions that have not yet been published or quarantined."""
    return subtract_all(raw.select("id", "cpf", "app", "timestamp"), silver, quarantine)


def preview_rows(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Return a deterministic preview of the first `limit` valid and `limit` invalid rows by id."""
    columns = ("id", *REVIEW_FIELDS)
    reviews = raw.select(*columns)
    valid = first_n_rows(filter_complete_rows(reviews), columns, limit).selectExpr(
        "'valid' AS zone", "*"
    )
    invalid = first_n_rows(filter_incomplete_rows(reviews), columns, limit).selectExpr(
        "'invalid' AS zone", "*"
    )
    return valid.unionByName(invalid)


def validity_summary(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the count and percentage of complete and incomplete rows in each group."""
    valid_count = f"count_if({all_present(REVIEW_FIELDS)})"
    invalid_count = f"count(*) - {valid_count}"
    return df.groupBy(*within).agg(
        *aliased_columns(
            total_records="count(*)",
            valid_count=valid_count,
            valid_percentage=percentage(valid_count, "count(*)"),
            invalid_count=invalid_count,
            invalid_percentage=percentage(invalid_count, "count(*)"),
        )
    )


def quarantine_reasons(quarantine: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each quarantined row's missing fields, attempt number and next publication date.

    An id appears at most once per zone and load date, so the number of load dates bounds the
    size of each window partition.
    """
    missing_fields = true_condition_names(
        {field: f"{field} IS NULL" for field in REVIEW_FIELDS}
    )
    rejections = quarantine.select(
        "odate", "id", "app", *aliased_columns(missing=missing_fields, rejected="true")
    )
    publications = silver.selectExpr("odate", "id", "false AS rejected")
    events = rejections.unionByName(publications, allowMissingColumns=True).filter(
        "id IS NOT NULL"
    )
    # Sort by descending date, rejections first on ties, so only later publications precede a rejection.
    window_spec = "PARTITION BY id ORDER BY odate DESC, rejected DESC"
    window_frame = "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    annotated_events = events.select(
        "*",
        *aliased_columns(
            attempt=f"int(count_if(rejected) OVER ({window_spec} {window_frame}))",
            published_odate=f"min(IF(rejected, NULL, odate)) OVER ({window_spec})",
        ),
    )
    null_id_rejections = rejections.filter("id IS NULL").selectExpr("*", "1 AS attempt")
    all_rejections = annotated_events.filter("rejected").unionByName(
        null_id_rejections, allowMissingColumns=True
    )
    return all_rejections.drop("rejected")
