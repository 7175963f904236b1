"""Deduplication of arrays of structs.

Spark's `array_distinct` compares structs pairwise, which is quadratic in the length of a history
array. These functions use sort-based deduplication instead.
"""

from cupel.functions.expressions import Expr, bind, struct


def sorted_distinct(array: Expr, by: str | None = None) -> Expr:
    """Return the distinct elements in ascending order.

    If given, `by` must name the struct's first field. Elements are then deduplicated on that
    field, keeping the smallest element for each key.
    """
    key_accessor = f".{by}" if by else ""
    is_first_occurrence = (
        f"place = 0 OR NOT (item{key_accessor} <=> ascending[place - 1]{key_accessor})"
    )
    deduplicated = f"filter(ascending, (item, place) -> {is_first_occurrence})"
    return bind("ascending", f"sort_array({array})", deduplicated)


def deduplicate_array(array: Expr) -> Expr:
    """Remove duplicate elements, keeping first occurrences in their original order."""
    indexed = f"transform({array}, (item, place) -> {struct('item', 'place')})"
    first_occurrences = sorted_distinct(indexed, by="item")
    keyed_by_index = f"transform({first_occurrences}, kept -> {struct(place='kept.place', item='kept.item')})"
    return f"sort_array({keyed_by_index}).item"
