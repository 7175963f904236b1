"""Duplicate, null and type checks, and the split into valid and rejected rows.

Checks never raise: failures are reported as results and do not stop a run.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cupel.functions.expressions import (
    Expr,
    all_present,
    comma_separated,
    literal,
    aliased_columns,
    true_condition_names,
    struct,
)
from cupel.operators.conform import as_int
from cupel.operators.joins import salts_from_counts, salted_lookup_join
from cupel.schemas import CHECK_NAMES, CRITICAL_FIELDS, REVIEW_FIELDS

# Check result codes, modeled on HTTP status codes.
PASSED = 200
BAD_DATA = 400
CONFLICT = 409


@dataclass(frozen=True)
class ValidationRules:
    """Configuration for the data quality checks. The defaults apply to reviews.

    A null `key` or `required` column rejects a row, while the null check reports only on the
    `critical` columns, so all checks can pass even though some rows are rejected.
    """

    key: str = "id"
    required: Sequence[str] = REVIEW_FIELDS
    critical: Sequence[str] = CRITICAL_FIELDS
    numeric: str = "rating"
    reject_duplicates: bool = True
    reject_non_numeric: bool = False


REVIEW_RULES = ValidationRules()


def filter_complete_rows(
    df: DataFrame, required_columns: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Return rows with no nulls in the required columns. Empty strings do not count as null."""
    return df.filter(all_present(required_columns))


def filter_incomplete_rows(
    df: DataFrame, required_columns: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Return rows with a null in any required column, the complement of `filter_complete_rows`."""
    return df.filter(f"NOT {all_present(required_columns)}")


def find_duplicate_keys(
    df: DataFrame, key: str = "id", within: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that occur more than once in a group, with their row count as `copies`.

    Null is not a duplicate key and never matches, but it is included because it can skew a join too.
    """
    return (
        df.groupBy(*within, key)
        .agg(*aliased_columns(copies="count(*)"))
        .filter("copies > 1")
    )


def find_duplicate_rows(
    df: DataFrame, key: str = "id", within: Sequence[str] = ()
) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence."""
    duplicates_df = salted_lookup_join(
        df, find_duplicate_keys(df, key, within), [*within, key], "semi"
    )
    return duplicates_df.select(*df.columns)


def _is_non_numeric(df: DataFrame, column: str) -> Expr:
    return f"{as_int(column, df.schema[column].dataType)} IS NULL"


def with_rejection_reasons(
    df: DataFrame,
    rules: ValidationRules = REVIEW_RULES,
    within: Sequence[str] = (),
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Add `reasons`, the rule violations for which a row is rejected. Valid rows have none.

    Pass a persisted result of `find_duplicate_keys` as `repeated` to save two scans.
    """
    violations = {
        f"null_{column}": f"{column} IS NULL" for column in (rules.key, *rules.required)
    }
    annotated_df = df
    if rules.reject_duplicates:
        keys, salts = [*within, rules.key], None
        if repeated is None:
            repeated = find_duplicate_keys(df, rules.key, within)
        else:
            salts = salts_from_counts(repeated, keys, "copies")
        annotated_df = salted_lookup_join(df, repeated, keys, salts=salts)
        violations[f"duplicate_{rules.key}"] = "copies > 1"
    if rules.reject_non_numeric:
        violations[f"non_numeric_{rules.numeric}"] = _is_non_numeric(df, rules.numeric)
    return annotated_df.select(
        *df.columns, *aliased_columns(reasons=true_condition_names(violations))
    )


def violation_count_exprs(
    df: DataFrame, rules: ValidationRules = REVIEW_RULES
) -> dict[str, Expr]:
    """Return the aggregates that `build_check_results` needs, except the `repeated_keys` column."""
    null_counts = {
        f"null_{column}": f"count_if({column} IS NULL)" for column in rules.critical
    }
    return null_counts | {
        "non_numeric": f"count_if({_is_non_numeric(df, rules.numeric)})"
    }


def _build_check_result(
    violation_count: Expr,
    failure_code: int,
    passed: str,
    failed: Expr,
    null_columns: Expr = "NULL",
) -> dict[str, Expr]:
    return {
        "status": f"{violation_count} = 0",
        "code": f"IF({violation_count} = 0, {PASSED}, {failure_code})",
        "offenders": violation_count,
        "null_columns": f"CAST({null_columns} AS STRING)",
        "message": f"IF({violation_count} = 0, {literal(passed)}, {failed})",
    }


def build_check_results(
    rules: ValidationRules = REVIEW_RULES,
) -> dict[str, dict[str, Expr]]:
    """Build each check's result fields from `repeated_keys` and `violation_count_exprs` columns."""
    null_count_labels = (
        f"IF(null_{c} > 0, concat('{c}=', null_{c}), NULL)" for c in rules.critical
    )
    null_columns = f"concat_ws(',', {comma_separated(null_count_labels)})"
    total_nulls = "(" + " + ".join(f"null_{column}" for column in rules.critical) + ")"
    return {
        "duplicate_check": _build_check_result(
            "repeated_keys",
            CONFLICT,
            passed=f"No {rules.key} is repeated.",
            failed=f"concat('Repeated values of {rules.key}: ', repeated_keys, '.')",
        ),
        "null_check": _build_check_result(
            total_nulls,
            BAD_DATA,
            passed="The critical columns hold no nulls.",
            failed=f"concat('Nulls in critical columns: ', {null_columns}, '.')",
            null_columns=f"IF({total_nulls} > 0, {null_columns}, NULL)",
        ),
        "type_consistency_check": _build_check_result(
            "non_numeric",
            BAD_DATA,
            passed=f"Every {rules.numeric} is a number.",
            failed=f"concat('Rows whose {rules.numeric} is no number: ', non_numeric, '.')",
        ),
    }


def run_checks(
    df: DataFrame,
    rules: ValidationRules = REVIEW_RULES,
    within: Sequence[str] = (),
    checks: Sequence[str] = CHECK_NAMES,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Return one row per check and group, with its status, code, violation count and message.

    Only the keys are shuffled; the other counts are aggregated during the scan. `repeated`
    accepts a persisted result of `find_duplicate_keys`.
    """
    count_exprs = {
        "total_records": "count(*)",
        "repeated_keys": "0L",
    } | violation_count_exprs(df, rules)
    counts_df = df.groupBy(*within).agg(*aliased_columns(**count_exprs))
    if "duplicate_check" in checks:
        repeated = (
            find_duplicate_keys(df, rules.key, within) if repeated is None else repeated
        )
        non_null_keys_df = repeated.filter(f"{rules.key} IS NOT NULL")
        duplicate_counts_df = non_null_keys_df.groupBy(*within).agg(
            *aliased_columns(repeated_keys="count(*)")
        )
        counts_df = (
            counts_df.unionByName(duplicate_counts_df, allowMissingColumns=True)
            .groupBy(*within)
            .agg(*aliased_columns(**{name: f"sum({name})" for name in count_exprs}))
        )
    check_results = build_check_results(rules)
    result_structs = comma_separated(
        struct(check_name=literal(name), **check_results[name]) for name in checks
    )
    columns = (
        "check_name",
        "status",
        "code",
        "offenders",
        "null_columns",
        "total_records",
    )
    return counts_df.selectExpr("*", f"inline(array({result_structs}))").select(
        *within, *columns, "message"
    )
