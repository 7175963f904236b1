"""Backfill the review history embedded in the silver table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cupel.functions.arrays import sorted_distinct
from cupel.functions.expressions import aliased_columns
from cupel.functions.reviews import recency_sort_key, review_from_struct
from cupel.operators.merge import build_historical_data, with_earlier_reviews
from cupel.schemas import REVIEW_FIELDS
from cupel.sources.dated_table import DatedTable


def with_rebuilt_history(silver: DataFrame, legacy: DataFrame) -> DataFrame:
    """Rebuild each row's history from the person's silver and legacy reviews on earlier dates.

    Existing history entries are kept because their source rows may no longer exist. Rows with a
    null id are unchanged.
    """
    columns = ("odate", *REVIEW_FIELDS)
    sources = silver.select(*columns).union(legacy.select(*columns))
    first_seen = sources.groupBy(*REVIEW_FIELDS).agg(
        *aliased_columns(odate="min(odate)")
    )
    existing = f"transform(array_compact(historical_data), old -> {recency_sort_key(review_from_struct('old'))})"
    reviews = sorted_distinct(
        f"concat(coalesce(earlier, array()), coalesce({existing}, array()))"
    )
    enriched = with_earlier_reviews(silver.filter("id IS NOT NULL"), first_seen)
    rebuilt = enriched.withColumn(
        "historical_data", expr(build_historical_data(reviews))
    )
    return rebuilt.select(*silver.columns).union(silver.filter("id IS NULL"))


def rebuild_history(silver: DatedTable, legacy: DataFrame) -> None:
    """Rewrite silver in place using `with_rebuilt_history`. Rerun the job if it is interrupted."""
    silver.recover()
    if dates := silver.stored_dates():
        silver.rewrite(
            silver.clustered(with_rebuilt_history(silver.read(), legacy)), dates
        )
