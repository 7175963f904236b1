"""General-purpose helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

Expr = str
"""A Spark SQL expression string, which may be a plain column name."""


def quote_identifier(name: str) -> Expr:
    """Quote `name` with backticks so it can contain any characters."""
    return "`" + name.replace("`", "``") + "`"


def aliased_columns(**expressions: Expr) -> list[Column]:
    """Build columns for `select` or `agg`, using each keyword as the alias."""
    return [
        expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]


def literal(text: str) -> Expr:
    """Build a string literal. `$` is also escaped because Spark substitutes `${...}` in SQL."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def comma_separated(expressions: Iterable[Expr]) -> str:
    """Join expressions into a comma-separated argument list."""
    return ", ".join(expressions)


def text_array(values: Iterable[str]) -> Expr:
    """Build an `array<string>` literal."""
    return f"CAST(array({comma_separated(map(literal, values))}) AS ARRAY<STRING>)"


def struct(*columns: str, **fields: Expr) -> Expr:
    """Build a struct from `columns`, which keep their names, followed by `fields`."""
    field_exprs = {column: quote_identifier(column) for column in columns} | fields
    return f"named_struct({comma_separated(f'{literal(name)}, {value}' for name, value in field_exprs.items())})"


def bind(name: str, value: Expr, body: Expr) -> Expr:
    """Evaluate `body` with `name` bound to `value`, computing `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def all_present(values: Iterable[Expr]) -> Expr:
    """Check whether all values are non-null."""
    return (
        "(" + (" AND ".join(f"{value} IS NOT NULL" for value in values) or "true") + ")"
    )


def true_condition_names(conditions: Mapping[str, Expr]) -> Expr:
    """Return an array of the names whose condition is true, in input order."""
    names = comma_separated(
        f"IF({condition}, {literal(name)}, '')"
        for name, condition in conditions.items()
    )
    return f"array_remove(array({names}), '')"


def percentage(part: Expr, total: Expr) -> Expr:
    """Return `part` as a percentage of `total`, or 0.0 if `total` is null or not positive."""
    return f"IF(({total}) > 0, 100D * ({part}) / ({total}), 0D)"


def hash_bucket(values: Iterable[Expr], num_buckets: Expr | int) -> Expr:
    """Hash the values to a bucket from 0 to `num_buckets` - 1.

    Unlike a random salt, the result is deterministic across task retries.
    """
    return f"CAST(pmod(xxhash64({comma_separated(values)}), {num_buckets}) AS INT)"
