"""Select the top-ranked rows of each group. Each task prunes its rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cupel.functions.expressions import Expr, comma_separated, aliased_columns, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Expr
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result never depends on row order. `aggregates` are
    computed over all rows of the key. Also supports streaming DataFrames.
    """
    sort_columns = [
        column
        for column in dict.fromkeys((*order_by, *df.columns))
        if column not in keys
    ]
    latest_df = df.groupBy(*keys).agg(
        *aliased_columns(_row=f"max({struct(*sort_columns)})", **aggregates)
    )
    return latest_df.select(*keys, "_row.*", *aggregates).select(
        *df.columns, *aggregates
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group by the SQL sort clause `order_by`, with their `position`.

    Spark plans this as a window group limit on both sides of the shuffle, so a large group costs
    no more to shuffle than a small one.
    """
    position = (
        f"row_number() OVER (PARTITION BY {comma_separated(keys)} ORDER BY {order_by})"
    )
    return df.select("*", *aliased_columns(position=position)).filter(
        f"position <= {n:d}"
    )


def first_n_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows in ascending order, nulls last, with their `position`."""
    top_df = df.orderBy(*(df[column].asc_nulls_last() for column in order_by)).limit(n)
    order_clause = comma_separated(f"{column} NULLS LAST" for column in order_by)
    return top_df.select(
        *aliased_columns(position=f"row_number() OVER (ORDER BY {order_clause})"), "*"
    )
