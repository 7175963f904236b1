"""Window computations for groups that are too large for one task.

A window function processes a whole group in one task. To avoid that, `slice_large_groups` first
range-partitions large groups into slices by their sort order. `with_running_aggregates` then runs
the window per slice and combines it with the aggregates of the group's preceding slices, using one
summary row per slice. The result matches a plain window regardless of the slice boundaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from cupel.functions.expressions import (
    Expr,
    bind,
    comma_separated,
    literal,
    aliased_columns,
    struct,
)
from cupel.sources.scratch import cached

ROWS_PER_SLICE = 20_000

# Maximum number of slice boundaries across all groups. This limits the size of the boundary list
# and the broadcast slice summaries; larger inputs get larger slices instead.
MAX_CUTS = 16_384

# A group with fewer sampled rows than this is too small to be worth slicing.
_MIN_CUTS_PER_GROUP = 4

SLICE = "_slice"

BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
THROUGH = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# SQL template per supported aggregate for merging two partial results, either of which may be null.
_COMBINE = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


class RunningAggregate(NamedTuple):
    """A running `sum`, `max` or `min` over the `BEFORE` or `THROUGH` frame. An empty sum is 0."""

    function: str
    value: Expr
    frame: str = BEFORE


def slice_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add `SLICE`, an index that increases with `order_by` in large groups and is null otherwise.

    Slice boundaries are sampled, which triggers a job. `sample_from` can be a cheaper DataFrame with
    the same key and sort columns and a similar distribution, such as `rows` before deduplication.
    Rows that tie on `order_by` share a slice, so deduplicate first.
    """
    source_df = (rows if sample_from is None else sample_from).select(*keys, *order_by)
    group_hash = f"xxhash64({comma_separated(keys)})"
    sort_key = struct(_group=group_hash, **{column: column for column in order_by})
    sample_df = source_df.sample(1 / ROWS_PER_SLICE, seed=1).select(
        *aliased_columns(cut=sort_key, draw="rand(2)")
    )
    with cached(sample_df):
        large_groups = _find_large_groups(sample_df)
    if not large_groups:
        return rows.withColumn(SLICE, expr("CAST(NULL AS INT)"))

    boundaries = [boundary for group in large_groups for boundary in group.cuts]
    boundaries_schema = literal(
        f"array<{sample_df.schema['cut'].dataType.simpleString()}>"
    )
    sorted_boundaries = f"sort_array(from_json({literal(f'[{comma_separated(boundaries)}]')}, {boundaries_schema}))"
    is_large = (
        f"{group_hash} IN ({comma_separated(f'{group[0]}L' for group in large_groups)})"
    )
    slice_index = count_at_most(sorted_boundaries, len(boundaries), sort_key)
    return rows.withColumn(SLICE, expr(f"IF({is_large}, {slice_index}, NULL)"))


def _find_large_groups(sample_df: DataFrame) -> list[Row]:
    """Return the hash and slice boundaries (`cuts`) of each large group.

    The sample is downsampled before it is moved to a single task.
    """
    sample_size = sample_df.count()
    if sample_size < _MIN_CUTS_PER_GROUP:
        return []
    return (
        sample_df.filter(f"draw * {sample_size} < {MAX_CUTS}")
        .limit(MAX_CUTS)
        .groupBy("cut._group")
        .agg(*aliased_columns(cuts="collect_list(to_json(cut))"))
        .filter(f"size(cuts) >= {_MIN_CUTS_PER_GROUP}")
        .collect()
    )


def count_at_most(sorted_array: Expr, length: int, value: Expr) -> Expr:
    """Build a binary search that counts the elements <= `value` in a constant sorted array."""
    steps = comma_separated(
        str(1 << bit) for bit in reversed(range(length.bit_length()))
    )
    next_offset = (
        f"IF(get({sorted_array}, passed + step - 1) <= sought, passed + step, passed)"
    )
    return bind(
        "sought",
        value,
        f"aggregate(array({steps}), 0, (passed, step) -> {next_offset})",
    )


def with_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add per-group running aggregates, in ascending order, to `slice_large_groups` output."""
    slice_window = f"PARTITION BY {comma_separated(keys)}, {SLICE} ORDER BY {comma_separated(order_by)}"
    slice_aggs = {
        name: f"{agg.function}({agg.value}) OVER ({slice_window} {agg.frame})"
        for name, agg in aggregates.items()
    }
    combined_aggs = {
        name: _COMBINE[agg.function].format(name, f"_carried_{name}")
        for name, agg in aggregates.items()
    }
    preceding_df = _aggregate_preceding_slices(sliced_df, keys, aggregates)
    joined_df = _join_slice_summaries(
        sliced_df.select("*", *aliased_columns(**slice_aggs)), preceding_df, keys
    )
    return joined_df.select(*sliced_df.columns, *aliased_columns(**combined_aggs))


def _join_slice_summaries(
    sliced_df: DataFrame, summaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join one summary per slice of a large group, at most 2 * MAX_CUTS in total.

    The join key uses a digest of the group keys, which can be long.
    """
    digest = f"unhex(sha2(to_json({struct(*keys)}), 256))"
    join_key = expr(f"IF({SLICE} IS NULL, NULL, {struct(SLICE, digest=digest)})")
    lookup_df = summaries_df.withColumn("_part", join_key).drop(*keys, SLICE)
    return sliced_df.withColumn("_part", join_key).join(
        broadcast(lookup_df), "_part", "left"
    )


def _aggregate_preceding_slices(
    sliced_df: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice, aggregate all preceding slices of the same group."""
    slice_aggs = {
        name: f"{agg.function}({agg.value})" for name, agg in aggregates.items()
    }
    preceding_window = f"PARTITION BY {comma_separated(keys)} ORDER BY {SLICE} {BEFORE}"
    preceding_aggs = {
        f"_carried_{name}": f"{agg.function}({name}) OVER ({preceding_window})"
        for name, agg in aggregates.items()
    }
    return (
        sliced_df.filter(f"{SLICE} IS NOT NULL")
        .groupBy(*keys, SLICE)
        .agg(*aliased_columns(**slice_aggs))
        .select(*keys, SLICE, *aliased_columns(**preceding_aggs))
    )


def with_sessions(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_gap_seconds: int,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add `session_start`, starting a new session after any gap longer than `max_gap_seconds`.

    The first `order_by` column is the timestamp. Rows where it is null have no session and are
    dropped.
    """
    time_column = order_by[0]
    sliced_df = slice_large_groups(rows, keys, order_by, sample_from)
    lagged_df = with_running_aggregates(
        sliced_df, keys, order_by, _previous=RunningAggregate("max", time_column)
    )
    is_same_session = (
        f"{time_column} - _previous <= INTERVAL {max_gap_seconds:d} SECONDS"
    )
    last_start = RunningAggregate(
        "max", f"IF({is_same_session}, NULL, {time_column})", THROUGH
    )
    sessions_df = with_running_aggregates(
        lagged_df, keys, order_by, session_start=last_start
    )
    return sessions_df.filter("session_start IS NOT NULL").drop("_previous", SLICE)


def values_at_ranks(
    rows: DataFrame, keys: Sequence[str], value: str, **ranks: Expr
) -> DataFrame:
    """Return the exact values at the given 1-based ranks of each group's sorted non-null values.

    Each rank is an expression in `n`, the number of those values. Unlike Spark's exact percentiles,
    this never holds a group in memory: a large group's slices are counted, and only those that
    contain a requested rank are shuffled and sorted.
    """
    group_window = f"PARTITION BY {comma_separated(keys)}"
    rank_conditions = {
        name: f"({rank}) BETWEEN below + 1 AND below + copies"
        for name, rank in ranks.items()
    }
    sliced_df = slice_large_groups(rows.select(*keys, value), keys, [value])
    target_slices_df = (
        sliced_df.filter(f"{SLICE} IS NOT NULL")
        .groupBy(*keys, SLICE)
        .agg(*aliased_columns(copies=f"count({value})"))
        .select(
            "*",
            *aliased_columns(
                below=f"sum(copies) OVER ({group_window} ORDER BY {SLICE}) - copies",
                n=f"sum(copies) OVER ({group_window})",
            ),
        )
        .filter(" OR ".join(rank_conditions.values()))
        .select(*keys, SLICE, *aliased_columns(skipped="below", group_size="n"))
    )
    slice_window = f"{group_window}, {SLICE}"
    cumulative_count = f"sum(copies) OVER ({slice_window} ORDER BY {value})"
    return (
        _join_slice_summaries(sliced_df, target_slices_df, keys)
        .filter(f"{SLICE} IS NULL OR skipped IS NOT NULL")
        .groupBy(*keys, SLICE, "skipped", "group_size", value)
        .agg(*aliased_columns(copies=f"count({value})"))
        .select(
            "*",
            *aliased_columns(
                below=f"coalesce(skipped, 0) + {cumulative_count} - copies",
                n=f"coalesce(group_size, sum(copies) OVER ({slice_window}))",
            ),
        )
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                **{
                    name: f"max(IF({condition}, {value}, NULL))"
                    for name, condition in rank_conditions.items()
                }
            )
        )
    )


def with_preceding_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    count: int,
) -> DataFrame:
    """Add `preceding_values`, the non-null `value` of up to `count` immediately preceding rows.

    `order_by` must be unique within a group. Rows are numbered and split into blocks. The last
    rows of each block are replicated to the next one, whose window frames include them.
    """
    block_size = max(ROWS_PER_SLICE, count)
    numbered_df = with_running_aggregates(
        slice_large_groups(rows, keys, order_by),
        keys,
        order_by,
        _place=RunningAggregate("sum", "1"),
    )
    block_ids = f"explode(sequence(_place DIV {block_size}, (_place + {count:d}) DIV {block_size}))"
    preceding_window = (
        f"PARTITION BY {comma_separated(keys)}, _block ORDER BY _place"
        f" ROWS BETWEEN {count:d} PRECEDING AND 1 PRECEDING"
    )
    return (
        numbered_df.select("*", *aliased_columns(_block=block_ids))
        .select(
            "*",
            *aliased_columns(
                preceding_values=f"collect_list({value}) OVER ({preceding_window})"
            ),
        )
        .filter(f"_block = _place DIV {block_size}")
        .select(*rows.columns, "preceding_values")
    )
