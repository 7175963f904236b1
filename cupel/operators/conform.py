"""Align a DataFrame to a target schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from cupel.functions.expressions import Expr, quote_identifier
from cupel.functions.numbers import try_parse_int


def as_int(value: Expr, value_type: DataType) -> Expr:
    """Cast a number or string to INT, truncating toward zero; null if invalid or out of range."""
    return (
        try_parse_int(value)
        if value_type == StringType()
        else f"try_cast({value} AS INT)"
    )


def _cast_column(source_field: StructField, target_type: DataType) -> Expr:
    column = quote_identifier(source_field.name)
    if source_field.dataType != target_type == IntegerType():
        return f"{as_int(column, source_field.dataType)} AS {column}"
    if source_field.dataType != target_type == StringType():
        return f"CAST({column} AS STRING) AS {column}"
    return column


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in `schema`, in schema order.

    Columns with an integer or string target type are cast, and invalid numbers become null. Other
    types pass through unchanged. Raises ValueError before any job runs if a column is missing.
    """
    source_schema = df.schema
    if missing := [name for name in schema.names if name not in source_schema.names]:
        raise ValueError(f"The input lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *(_cast_column(source_schema[field.name], field.dataType) for field in schema)
    )


def add_missing_columns(df: DataFrame, defaults: Mapping[str, str | None]) -> DataFrame:
    """Add missing string columns from `defaults`. Existing values, including nulls, are kept."""
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(
        {name: lit(value).cast("string") for name, value in missing.items()}
    )
