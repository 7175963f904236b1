"""Current-state table with the latest version of each review, alongside silver's daily batches."""

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.expressions import aliased_columns, struct
from cupel.functions.reviews import IS_PUBLISHABLE
from cupel.operators.ranking import latest_per_key
from cupel.operators.standardize import prepare_batch
from cupel.schemas import RECENCY_ORDER, REVIEW_FIELDS, build_schema
from cupel.sources.keyed_table import KeyedTable

CURRENT_REVIEW_SCHEMA = build_schema("id", *REVIEW_FIELDS, "odate", "action")

_COLUMNS = ("id", *REVIEW_FIELDS, "odate")
_PRECEDENCE = ("odate", *RECENCY_ORDER)


def current_reviews_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at `path`. `action` records how each row has changed since seeding."""
    return KeyedTable(spark, path, CURRENT_REVIEW_SCHEMA, ["id"])


def seed_current_reviews(target: KeyedTable, silver: DataFrame) -> None:
    """Seed the table with the latest silver row for each review. No-op if already initialized."""
    latest = latest_per_key(
        silver.filter("id IS NOT NULL").select(*_COLUMNS), ["id"], ["odate"]
    )
    target.upsert(latest.selectExpr("*", "'kept' AS action"), version=0)


def upsert_current_reviews(target: KeyedTable, raw: DataFrame) -> None:
    """Upsert valid rows from any load dates, writing only new or superseding rows.

    Precedence is by load date, then review recency; a raw row replaces a seeded row with the same
    date. The upsert is therefore idempotent, and dates can be applied in any order.
    """
    valid = prepare_batch(raw.filter(IS_PUBLISHABLE)).select(*_COLUMNS)
    existing = target.read().select(
        "id", *aliased_columns(stored=struct(*_PRECEDENCE), origin="action")
    )
    should_upsert = f"""CASE
        WHEN origin IS NULL THEN true
        WHEN origin = 'kept' THEN odate >= stored.odate
        ELSE {struct(*_PRECEDENCE)} > stored END"""
    action = "IF(origin IN ('kept', 'updated'), 'updated', 'inserted')"
    candidates = latest_per_key(valid, ["id"], _PRECEDENCE).join(existing, "id", "left")
    target.upsert(
        candidates.filter(should_upsert).select(
            *_COLUMNS, *aliased_columns(action=action)
        )
    )
