"""Helpers for load dates, which are passed to jobs as `yyyyMMdd` strings."""

import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.expressions import text_array

END_OF_TIME = "99991231"

_LOAD_DATE_FORMAT = "%Y%m%d"


def as_date(load_date: str) -> date:
    """Parse a load date, raising ValueError unless it is a valid `yyyyMMdd` date."""
    if not re.fullmatch("[0-9]{8}", load_date):
        raise ValueError(f"A load date is written yyyyMMdd, got {load_date!r}")
    return datetime.strptime(load_date, _LOAD_DATE_FORMAT).date()


def date_range(first_date: str, last_date: str) -> list[str]:
    """Return every load date from `first_date` to `last_date`, inclusive."""
    start = as_date(first_date)
    end = as_date(last_date)
    if end < start:
        raise ValueError(
            f"The last load date {last_date} lies before the first, {first_date}"
        )
    return [
        (start + timedelta(offset)).strftime(_LOAD_DATE_FORMAT)
        for offset in range((end - start).days + 1)
    ]


def build_date_spine(spark: SparkSession, dates: Sequence[str]) -> DataFrame:
    """Build a DataFrame with one `odate` row per date, so reports can list dates with no data."""
    return spark.sql(f"SELECT explode({text_array(dates)}) AS odate")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def today() -> str:
    """Return the current load date in UTC."""
    return utc_now().strftime(_LOAD_DATE_FORMAT)
