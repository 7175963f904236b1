"""Standardize raw reviews for comparison and publishing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cupel.functions.paths import has_segment, segment_of_app
from cupel.functions.text import fold_ascii
from cupel.operators.transliterate import with_transliteration
from cupel.schemas import REVIEW_FIELDS

STANDARD_COLUMNS = (
    "id",
    "cpf",
    "customer_id",
    "age",
    "segmento",
    "app",
    "os",
    "os_version",
    "country",
    "app_version",
    "rating",
    "votes_count",
    "timestamp",
    "comment",
)


def filter_to_segments(raw_df: DataFrame) -> DataFrame:
    """Keep rows whose app belongs to a customer segment, and add that segment as `segmento`."""
    if "segmento" in raw_df.columns:
        return raw_df
    return raw_df.filter(has_segment("app")).withColumn(
        "segmento", expr(segment_of_app("app"))
    )


def normalize_comments(df: DataFrame, transliterate: bool = False) -> DataFrame:
    """Normalize `comment` to uppercase ASCII.

    `transliterate` also romanizes non-Latin scripts, which triggers one job.
    """
    if transliterate:
        return with_transliteration(df, "comment", "comment")
    return df.withColumn("comment", expr(fold_ascii("comment")))


def standardize(raw_df: DataFrame) -> DataFrame:
    """Filter to customer segments, normalize comments and select the standard columns."""
    return normalize_comments(filter_to_segments(raw_df)).select(*STANDARD_COLUMNS)


def prepare_batch(raw_df: DataFrame, fold: bool = True) -> DataFrame:
    """Filter to customer segments and conform to the silver schema for merging with history."""
    df = filter_to_segments(raw_df).withColumn("rating", expr("CAST(rating AS STRING)"))
    df = df.select("odate", "id", *REVIEW_FIELDS, "segmento")
    return normalize_comments(df) if fold else df
