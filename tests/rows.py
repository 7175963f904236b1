"""Builders for small test tables. All persons, numbers and comments are synthetic."""

from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel import schemas

_DEFAULT_REVIEW = {
    "id": "r1",
    "customer_id": "account-1",
    "cpf": "person-1",
    "app": "bank_pf",
    "app_version": "1.0.0",
    "os_version": "14",
    "os": "Android",
}


def make_bronze_row(**overrides) -> dict:
    """Build a complete bronze row for 2025-04-01, with optional field overrides."""
    metadata = {
        "odate": "20250401",
        "landed_at": datetime(2025, 4, 1, 12),
        "votes_count": 0,
    }
    content = {"rating": 5.0, "timestamp": "2025-04-01T10:00:00", "comment": "Ótimo"}
    return _DEFAULT_REVIEW | metadata | content | overrides


def make_silver_row(**overrides) -> dict:
    """Build the silver equivalent of `make_bronze_row()`, with a load date one month earlier."""
    content = {"rating": "5.0", "timestamp": "2025-04-01T10:00:00", "comment": "OTIMO"}
    metadata = {"segmento": "pf", "historical_data": [], "odate": "20250301"}
    return _DEFAULT_REVIEW | content | metadata | overrides


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def bronze(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, schemas.BRONZE, *rows)


def silver(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, schemas.SILVER, *rows)
