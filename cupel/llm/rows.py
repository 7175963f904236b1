"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from cupel.functions.expressions import (
    Expr,
    comma_separated,
    aliased_columns,
    quote_identifier,
)

ROW = "row"
"""Struct column that holds the input columns to avoid name collisions with an operator's own."""

_REPLICAS_PER_TASK = 4096


def pack_rows(df: DataFrame, **derived_columns: Expr) -> DataFrame:
    """Pack all columns into the `ROW` struct and add the derived columns alongside it."""
    return df.select(struct("*").alias(ROW), *aliased_columns(**derived_columns))


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `ROW` struct and append `result_columns`, replacing fields of the same name."""
    field_names = df.schema[ROW].dataType.names
    passthrough = [
        f"{ROW}.{quote_identifier(name)}"
        for name in field_names
        if name.lower() not in result_columns
    ]
    return df.selectExpr(*passthrough, *result_columns)


def text_digest(text: Expr) -> Expr:
    """Hash text to a 16-byte join or grouping key. Null is treated as an empty string."""
    return f"unhex(left(sha2(coalesce({text}, ''), 256), 32))"


def long_array(values: Iterable[int]) -> Expr:
    """Build a constant `array<bigint>` that is a single query plan node regardless of length."""
    return f"from_json('[{comma_separated(map(str, values))}]', 'array<bigint>')"


def replicate_rows(
    df: DataFrame, count: Expr, index_column: str, partition_key: str
) -> DataFrame:
    """Replicate each row `count` times, indexed from 0. Large counts are split across tasks."""
    step = _REPLICAS_PER_TASK
    return (
        df.filter(f"{count} > 0")
        .select(
            "*", *aliased_columns(_from=f"explode(sequence(0L, {count} - 1, {step}L))")
        )
        .repartition(shuffle_partitions(df), partition_key, "_from")
        .withColumn(
            index_column,
            expr(f"explode(sequence(_from, least(_from + {step}, {count}) - 1))"),
        )
        .drop("_from")
    )


def with_duplicate_index(df: DataFrame, partition_key: str) -> DataFrame:
    """Add a `copy` column that indexes duplicate rows from 0, independent of order or partitioning.

    `partition_key` should be a high-cardinality column.
    """
    counts_df = df.groupBy(*df.columns).agg(*aliased_columns(_copies="count(*)"))
    return replicate_rows(counts_df, "_copies", "copy", partition_key).drop("_copies")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
