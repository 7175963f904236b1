"""Expressions for comparing reviews, filling their null fields and converting them to structs.

A `Review` maps each field name to its expression: a top-level column or a nested struct field.
"""

from collections.abc import Mapping

from cupel.functions.expressions import Expr, all_present, struct
from cupel.functions.numbers import canonical_decimal
from cupel.schemas import RECENCY_ORDER, REVIEW_FIELDS, SNAPSHOT

Review = Mapping[str, Expr]

CURRENT_ROW_REVIEW: Review = {field: field for field in REVIEW_FIELDS}

IS_PUBLISHABLE: Expr = all_present(("id", *REVIEW_FIELDS))

ZONE: Expr = f"IF({IS_PUBLISHABLE}, 'silver', 'quarantine')"

# Count a single small field so nested schema pruning can skip the other nine.
HISTORY_LENGTH: Expr = "coalesce(array_size(historical_data.os), 0)"


def review_from_struct(struct_expr: Expr) -> Review:
    """Build a `Review` that references the fields of a struct."""
    return {field: f"{struct_expr}.{field}" for field in REVIEW_FIELDS}


def recency_sort_key(review: Review) -> Expr:
    """Build a struct sort key that orders reviews from earliest to latest."""
    return struct(**{field: review[field] for field in RECENCY_ORDER})


def to_history_entry(review: Review, segment: Expr) -> Expr:
    """Convert a review to a `historical_data` entry."""
    fields = {**review, "segmento": segment}
    return struct(**{name: fields[name] for name in SNAPSHOT.names})


def coalesce_review(review: Review, fallback: Review) -> Review:
    """Fill the review's null fields from `fallback`."""
    return {
        field: f"coalesce({review[field]}, {fallback[field]})"
        for field in REVIEW_FIELDS
    }


def ratings_differ(left: Expr, right: Expr) -> Expr:
    """Check whether both ratings are plain decimals and differ numerically (`5` equals `5.0`)."""
    values_differ = f"{canonical_decimal(left)} <> {canonical_decimal(right)}"
    return f"coalesce({left} <> {right} AND {values_differ}, false)"


def exact_changes(left: Review, right: Review) -> dict[str, Expr]:
    """Map each field to a predicate that is true when both values are non-null and differ."""
    return {field: f"{left[field]} <> {right[field]}" for field in REVIEW_FIELDS}


def reviews_differ(left: Review, right: Review) -> Expr:
    """Check whether any field differs. A null on either side does not count as a change."""
    changes = exact_changes(left, right)
    # Compare timestamps first to short-circuit most pairs, and ratings last because they cost the most.
    conditions = [changes[field] for field in RECENCY_ORDER if field != "rating"]
    conditions.append(ratings_differ(left["rating"], right["rating"]))
    return f"coalesce({' OR '.join(conditions)}, false)"
