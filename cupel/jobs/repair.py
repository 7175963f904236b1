"""Repair the silver table in place and migrate legacy data to the current schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cupel.functions.arrays import deduplicate_array, sorted_distinct
from cupel.functions.paths import segment_of_app
from cupel.functions.reviews import (
    recency_sort_key,
    review_from_struct,
    to_history_entry,
)
from cupel.operators.conform import add_missing_columns
from cupel.schemas import SILVER
from cupel.sources.dated_table import HISTORY_DEFAULTS, DatedTable

_SEGMENT = f"coalesce(segmento, {segment_of_app('app', otherwise=repr('NA'))})"


def _normalize_history() -> str:
    reviews = f"transform(array_compact(historical_data), old -> {recency_sort_key(review_from_struct('old'))})"
    entry = to_history_entry(review_from_struct("old"), _SEGMENT)
    return f"coalesce(transform({sorted_distinct(reviews)}, old -> {entry}), array())"


def repair_rows(silver: DataFrame) -> DataFrame:
    """Drop rows with a null id, fill missing segments, and sort and deduplicate each history."""
    repairs = {
        "segmento": expr(_SEGMENT),
        "historical_data": expr(_normalize_history()),
    }
    return silver.filter("id IS NOT NULL").withColumns(repairs)


def repair_silver(silver: DatedTable, quarantine: DatedTable) -> list[str]:
    """Repair silver in place, rewriting only the affected partitions, and return their dates.

    Rows with a null id move to quarantine. They are appended there before being removed from
    silver, skipping any that an interrupted run already appended.
    """
    silver.recover()
    is_valid = f"id IS NOT NULL AND segmento IS NOT NULL AND historical_data <=> {_normalize_history()}"
    stored = silver.read()
    dates = silver.dates_in(stored.filter(f"NOT ({is_valid})"))
    if dates:
        affected = stored.filter(stored[silver.date_column].isin(dates))
        already_quarantined = quarantine.read_dates(dates).filter("id IS NULL")
        quarantine.append(affected.filter("id IS NULL").exceptAll(already_quarantined))
        silver.rewrite(repair_rows(affected), dates)
    return dates


def convert_legacy_rows(legacy: DataFrame) -> DataFrame:
    """Convert legacy rows to the silver schema, flattening and deduplicating the nested history."""
    entries = "array_compact(flatten(array_compact(historical_data)))"
    entry = to_history_entry(review_from_struct("old"), "old.segmento")
    history = (
        f"coalesce(transform({deduplicate_array(entries)}, old -> {entry}), array())"
    )
    df = add_missing_columns(legacy, HISTORY_DEFAULTS).withColumn(
        "historical_data", expr(history)
    )
    return df.select(*SILVER.names)


def migrate_legacy(legacy: DataFrame, target: DatedTable) -> None:
    """Write legacy rows to `target` in the silver schema, overwriting their date partitions."""
    target.replace(convert_legacy_rows(target.clustered(legacy)))
