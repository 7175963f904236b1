"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Rows are ordered by a hash key. Each pass over a narrow table of keys and sizes counts the exact
bytes between probe keys, and refines the probes wherever a shard boundary is still out of
tolerance. The full rows are then shuffled once. The histogram also gives the row offset of each key
range, so multiple tasks can number one shard in parallel. Only built-in functions process the rows.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cupel.functions.expressions import (
    comma_separated,
    aliased_columns,
    quote_identifier,
)
from cupel.llm.rows import (
    ROW,
    long_array,
    with_duplicate_index,
    pack_rows,
    shuffle_partitions,
    unpack_rows,
)
from cupel.operators.ordered import count_at_most
from cupel.sources.scratch import materialize

# Per-record overhead in addition to the text, such as a length prefix.
RECORD_OVERHEAD_BYTES = 8

# Target bytes sorted per task. For inputs larger than MAX_TASKS * BYTES_PER_TASK, the task size
# grows instead of the task count, which bounds the histogram size.
BYTES_PER_TASK = 256 * 1024 * 1024
MAX_TASKS = 50_000

_PROBES_PER_BOUNDARY = 64

# The low bits of a key break ties between identical texts.
_TIE_MASK = (1 << 24) - 1


class HistogramBin(NamedTuple):
    """Min key, max key, row count and total bytes of the rows between two adjacent probes."""

    low: int
    high: int
    rows: int
    size: int


def assign_shards(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.001,
    id_column: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, and sort by shard and slot.

    Shards are numbered from 0, and slots are consecutive from 0 within each shard. A row's size is
    the UTF-8 byte length of its text (0 if null) plus `RECORD_OVERHEAD_BYTES`. Each boundary is
    within `tolerance` times the mean shard size of its ideal position, or within half a row,
    whichever is larger. Identical texts get adjacent slots and are separated only when a boundary
    falls between them. The result is independent of input order and partitioning.

    Every row is returned exactly once, even if its id is null or duplicated. With fewer rows than
    shards, some shards are empty, and empty input produces empty output. Other columns pass
    through, but existing columns with the same name as an output column are overwritten.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError(
            "Sharding needs at least one shard and a tolerance of 0 or more"
        )
    text_hash, id_hash = (
        f"xxhash64({seed:d}, {quote_identifier(column)})"
        for column in (text, id_column)
    )
    keyed_df = pack_rows(
        docs,
        key=f"({text_hash} & ~{_TIE_MASK}L) | ({id_hash} & {_TIE_MASK}L)",
        size=f"coalesce(octet_length({quote_identifier(text)}), 0) + {RECORD_OVERHEAD_BYTES}L",
    )
    bins = _refine_histogram(keyed_df, shards, tolerance)
    if colliding_keys := [
        bin_.low
        for bin_ in _find_bins_to_split(bins, shards, tolerance)
        if bin_.rows > 1
    ]:
        keyed_df = _resolve_key_collisions(keyed_df, colliding_keys)
        bins = _refine_histogram(keyed_df, shards, tolerance)
    return unpack_rows(
        _shuffle_and_number_rows(keyed_df, bins, shards), "size", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard.

    Each file holds a contiguous range of slots, and a shard's file names sort in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _refine_histogram(
    keyed_df: DataFrame, shards: int, tolerance: float
) -> list[HistogramBin]:
    """Split bins until no bin with multiple keys is too coarse, and return them in key order."""
    sizes_df = materialize(keyed_df.select("key", "size"), "shard-keys")
    step = 2**64 // (shards * _PROBES_PER_BOUNDARY)
    bins = _build_histogram(sizes_df, list(range(-(2**63), 2**63, step)))
    while True:
        new_probes = {
            bin_.low + 1 + (bin_.high - bin_.low) * part // num_parts
            for bin_, num_parts in _find_bins_to_split(bins, shards, tolerance).items()
            if bin_.low < bin_.high
            for part in range(1, num_parts)
        }
        if not new_probes:
            return bins
        bins = _build_histogram(
            sizes_df, sorted(new_probes.union(bin_.low for bin_ in bins))
        )


def _build_histogram(sizes_df: DataFrame, probes: list[int]) -> list[HistogramBin]:
    """Compute the non-empty bins between the probes in a single pass."""
    bin_index = count_at_most(long_array(probes), len(probes), "key")
    bin_stats_df = sizes_df.groupBy(*aliased_columns(cell=bin_index)).agg(
        *aliased_columns(
            low="min(key)", high="max(key)", rows="count(*)", size="sum(size)"
        )
    )
    return sorted(HistogramBin(*row) for row in bin_stats_df.drop("cell").collect())


def _cumulative_bytes(bins: list[HistogramBin]) -> list[int]:
    return [0, *accumulate(bin_.size for bin_ in bins)]


def _ideal_boundaries(total: int, shards: int) -> list[float]:
    return [total * shard / shards for shard in range(1, shards) if total]


def _find_bins_to_split(
    bins: list[HistogramBin], shards: int, tolerance: float
) -> dict[HistogramBin, int]:
    """Return split counts for bins that exceed the task size or put a boundary out of tolerance."""
    offsets = _cumulative_bytes(bins)
    task_bytes = max(BYTES_PER_TASK, offsets[-1] // MAX_TASKS)
    split_counts = {
        bin_: 2 * bin_.size // task_bytes for bin_ in bins if bin_.size > task_bytes
    }
    for boundary in _ideal_boundaries(offsets[-1], shards):
        upper = bisect_left(offsets, boundary)
        if (
            min(offsets[upper] - boundary, boundary - offsets[upper - 1])
            > tolerance * offsets[-1] / shards
        ):
            split_counts[bins[upper - 1]] = (
                split_counts.get(bins[upper - 1], 0) + _PROBES_PER_BOUNDARY
            )
    return split_counts


def _resolve_key_collisions(keyed_df: DataFrame, keys: list[int]) -> DataFrame:
    """Salt `keys` to separate rows that share a key because they have the same id and text."""
    is_collision = f"key IN ({comma_separated(f'{key}L' for key in keys)})"
    salted_key = f"key ^ (xxhash64(to_json({ROW}), copy) & {_TIE_MASK}L)"
    salted_df = with_duplicate_index(keyed_df.filter(is_collision), "key").withColumn(
        "key", expr(salted_key)
    )
    return keyed_df.filter(f"NOT {is_collision}").unionByName(
        materialize(salted_df.drop("copy"), "shard-ties")
    )


def _shuffle_and_number_rows(
    keyed_df: DataFrame, bins: list[HistogramBin], shards: int
) -> DataFrame:
    """Shuffle each range of bins to its own partition, then sort and number its rows."""
    ranges = _plan_task_ranges(bins, shards, shuffle_partitions(keyed_df)) or [
        (0, 0, 0)
    ]
    first_keys, shard_ids, first_slots = map(long_array, zip(*ranges))
    row_index = "row_number() OVER (PARTITION BY run ORDER BY key) - 1"
    return (
        keyed_df.withColumn(
            "run", expr(f"{count_at_most(first_keys, len(ranges), 'key')} - 1")
        )
        .repartitionById(len(ranges), "run")
        .select(
            "*",
            *aliased_columns(
                shard=f"int({shard_ids}[run])", slot=f"{first_slots}[run] + {row_index}"
            ),
        )
    )


def _plan_task_ranges(
    bins: list[HistogramBin], shards: int, num_tasks: int
) -> list[tuple[int, int, int]]:
    """Group adjacent bins into task-sized ranges, returned as (first key, shard, first slot)."""
    offsets = _cumulative_bytes(bins)
    boundaries = _ideal_boundaries(offsets[-1], shards)
    num_tasks = min(max(num_tasks, offsets[-1] // BYTES_PER_TASK), MAX_TASKS)
    ranges_per_shard = -(-num_tasks // shards)
    ranges, row_counts = {}, [0] * shards
    for bin_, offset in zip(bins, offsets):
        midpoint = offset + bin_.size / 2
        shard = bisect_right(boundaries, midpoint)
        range_id = int(midpoint / offsets[-1] * shards * ranges_per_shard)
        ranges.setdefault((shard, range_id), (bin_.low, shard, row_counts[shard]))
        row_counts[shard] += bin_.rows
    return list(ranges.values())
