"""Expressions for fields shared by run reports, failure reports and job run logs."""

from cupel.functions.expressions import Expr
from cupel.schemas import CHECK_NAMES

# Placeholder used in failure reports when no affected segment is known.
UNKNOWN_CLIENT = "UNKNOWN_CLIENT"


def segment_label(segments: Expr) -> Expr:
    """Format segments as a label like `PF,PJ`, with `UNKNOWN` for null elements and `NA` if empty."""
    names = f"transform({segments}, segment -> upper(coalesce(segment, 'UNKNOWN')))"
    return f"IF(size({segments}) > 0, array_join(sort_array(array_distinct({names})), ','), 'NA')"


def client_list(segments: Expr) -> Expr:
    """Return the sorted distinct non-null segments, or `[UNKNOWN_CLIENT]` if there are none."""
    distinct_segments = f"sort_array(array_distinct(array_compact({segments})))"
    return f"IF(size({distinct_segments}) > 0, {distinct_segments}, array('{UNKNOWN_CLIENT}'))"


def count_checks_with_status(results: Expr, status: bool) -> Expr:
    """Count the checks in a `validation_results` struct with the given status, ignoring nulls."""
    return (
        "("
        + " + ".join(
            f"int({results}.{check}.status <=> {status})" for check in CHECK_NAMES
        )
        + ")"
    )


def is_kind(kind: str) -> Expr:
    """Check whether a run message's `kind` matches the given value, ignoring case."""
    return rf"coalesce(kind RLIKE r'(?i)\A{kind}\z', false)"
