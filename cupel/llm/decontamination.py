"""Detect verbatim and lightly edited benchmark items in documents.

Texts are split into two-word shingles, ignoring case and punctuation. The SimHash of each sliding
window of an item is stored in a Hamming index, which is queried with every document window of the
same size. Each neighbour gives a candidate alignment, which is verified by the exact weighted
Jaccard similarity between the item and the document span of the same length. A verbatim copy has
distance 0 and similarity 1, so it is always found.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.functions.expressions import aliased_columns, quote_identifier
from cupel.llm.batches import counts_to_offsets, make_text_udf
from cupel.llm.rows import ROW, pack_rows, text_digest, unpack_rows
from cupel.llm.simhash import (
    HammingIndex,
    block_flip_masks,
    cumulative_bit_counts,
    compute_window_fingerprints,
)
from cupel.llm.words import Hashes, hash_ngrams, hash_words
from cupel.operators.joins import salted_lookup_join
from cupel.sources.scratch import materialize

# An item's length in shingles is rounded down to one of these sizes to limit the number of
# indexes. The sizes are odd to avoid ties in the SimHash majority vote.
WINDOW_SIZES = (3, 5, 9, 13, 21, 35, 55, 89, 145, 233)

# Approximate limit on the variants a task indexes per fingerprint block. Larger benchmarks are
# split into batches, with one pass over the documents per batch.
VARIANTS_PER_PASS = 3_000_000

_WINDOWS_AT_A_TIME = 8192

_LEAKS_TYPE = "array<struct<item_id: bigint, start_word: bigint, similarity: double>>"
_LEAK = pa.struct(
    {"item_id": pa.int64(), "start_word": pa.int64(), "similarity": pa.float64()}
)


class _BenchmarkItem(NamedTuple):
    """A benchmark item's ordered shingles and their weights. Unlisted shingles have weight 1."""

    item_id: int | None
    shingles: np.ndarray
    weights: dict[int, float]

    @property
    def window(self) -> int:
        return WINDOW_SIZES[bisect_right(WINDOW_SIZES, len(self.shingles)) - 1]

    def similarity(self, stretch: np.ndarray) -> float:
        item_shingles = set(self.shingles.tolist())
        span_shingles = set(stretch.tolist())
        intersection_weight, union_weight = (
            math.fsum(self.weights.get(shingle, 1.0) for shingle in shingles)
            for shingles in (
                item_shingles & span_shingles,
                item_shingles | span_shingles,
            )
        )
        return intersection_weight / union_weight


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 11,
    min_similarity: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Flag documents that contain benchmark items by adding `leaks` and `contaminated` columns.

    `benchmark` must have an integer `item_id` and a `text` column. `leaks` lists each item found
    anywhere in the document, sorted by id, with the `start_word` and `similarity` of its best
    match. All windows within Hamming distance `radius` (out of 64 bits) are verified. A shingle
    shared by n items has weight 1 / (1 + ln n), so common instructions do not count as leaks. A
    radius of 7 compares an eighth of the candidates but finds fewer edited copies.

    Null and empty texts are never flagged. Null items and items under four words are too short to
    be evidence and match nothing. Items are deduplicated by text, keeping the smallest id.
    Duplicate rows and null ids are preserved. Empty input gives empty output, and an empty
    benchmark flags nothing. Other columns pass through unless an output column replaces them.
    """
    rows = pack_rows(docs, digest=text_digest(quote_identifier(text)))

    def search_batch(items: list[_BenchmarkItem]) -> DataFrame:
        search_udf = make_text_udf(
            _BenchmarkIndex(items, radius, min_similarity).search, _LEAKS_TYPE
        )
        return rows.withColumn("leaks", search_udf(f"{ROW}.{quote_identifier(text)}"))

    # The last batch, usually the only one, is searched inline to avoid a shuffle.
    batches = _batch_items(_weighted_items(benchmark), radius)
    batch, previous_matches = next(batches), []
    for next_batch in batches:
        matches = (
            search_batch(batch)
            .selectExpr("digest", "explode(leaks) AS leak")
            .distinct()
        )
        previous_matches.append(materialize(matches, "leaks"))
        batch = next_batch
    with_leaks = search_batch(batch)
    leaks_expr = "leaks"
    if previous_matches:
        by_digest = reduce(DataFrame.union, previous_matches).groupBy("digest")
        previous_leaks = by_digest.agg(*aliased_columns(earlier="collect_list(leak)"))
        with_leaks = salted_lookup_join(
            with_leaks, previous_leaks, ["digest"], sample_from=rows
        )
        leaks_expr = "concat(leaks, coalesce(earlier, array()))"
    output_columns = aliased_columns(
        leaks=f"sort_array({leaks_expr})", contaminated=f"size({leaks_expr}) > 0"
    )
    return unpack_rows(with_leaks.select(ROW, *output_columns), "leaks", "contaminated")


def _shingles(texts: pa.Array) -> Hashes:
    return hash_ngrams(hash_words(texts, keep_punctuation=False), (0, 1))


def _weighted_items(benchmark: DataFrame) -> DataFrame:
    """Return each distinct item with its `shingles` and the weights of its `shared` shingles."""

    def to_shingle_lists(texts: pa.Array) -> pa.Array:
        values, counts = _shingles(texts)
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts), values.view(np.int64)
        )

    distinct_items = benchmark.groupBy("text").agg(
        *aliased_columns(item_id="bigint(min(item_id))")
    )
    shingled = distinct_items.select(
        "item_id",
        *aliased_columns(digest=text_digest("text")),
        make_text_udf(to_shingle_lists, "array<bigint>")("text").alias("shingles"),
    )
    items = materialize(
        shingled.filter(f"size(shingles) >= {WINDOW_SIZES[0]}"), "benchmark-items"
    )
    item_shingles = items.selectExpr(
        "digest", "explode(array_distinct(shingles)) AS shingle"
    )
    shared_counts = (
        item_shingles.groupBy("shingle")
        .agg(*aliased_columns(items="count(*)"))
        .filter("items > 1")
    )
    shared_weights = (
        salted_lookup_join(
            item_shingles, shared_counts, ["shingle"], "inner", ["digest"]
        )
        .groupBy("digest")
        .agg(
            *aliased_columns(
                shared="collect_list(struct(shingle, 1 / (1 + ln(items))))"
            )
        )
    )
    return items.join(shared_weights, "digest", "left")


def _batch_items(items: DataFrame, radius: int) -> Iterator[list[_BenchmarkItem]]:
    """Yield one or more batches. Only a single-item batch may exceed `VARIANTS_PER_PASS`."""
    variants_per_window = len(block_flip_masks(radius))
    batch, batch_cost = [], 0
    for row in materialize(items, "benchmark-weights").toLocalIterator():
        weights = {shingle % 2**64: weight for shingle, weight in row.shared or ()}
        item = _BenchmarkItem(
            row.item_id, np.array(row.shingles, np.int64).view(np.uint64), weights
        )
        cost = (
            len(item.shingles)
            + (len(item.shingles) - item.window + 1) * variants_per_window
        )
        if batch and batch_cost + cost > VARIANTS_PER_PASS:
            yield batch
            batch, batch_cost = [], 0
        batch.append(item)
        batch_cost += cost
    yield batch


class _BenchmarkIndex:
    """Search index for a batch of items. Only the items are serialized; tasks build it lazily."""

    def __init__(self, items: list[_BenchmarkItem], radius: int, min_similarity: float):
        self._items = items
        self._radius = radius
        self._min_similarity = min_similarity

    @cached_property
    def _by_size(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """Map each window size to a Hamming index and each entry's item index and position."""
        windows_by_size = defaultdict(list)
        for item_index, item in enumerate(self._items):
            fingerprints = compute_window_fingerprints(
                cumulative_bit_counts(item.shingles), item.window
            )
            positions = np.arange(len(fingerprints))
            windows_by_size[item.window].append(
                (fingerprints, np.full_like(positions, item_index), positions)
            )
        indexes = {}
        for size, parts in windows_by_size.items():
            fingerprints, item_indices, positions = map(np.concatenate, zip(*parts))
            indexes[size] = (
                HammingIndex(fingerprints, self._radius),
                item_indices,
                positions,
            )
        return indexes

    def search(self, texts: pa.Array) -> pa.Array:
        shingles, counts = _shingles(texts)
        offsets = counts_to_offsets(counts)
        best_matches: list[dict[int, tuple]] = [{} for _ in counts]
        for row, item_index, start in sorted(set(self._placements(shingles, offsets))):
            item = self._items[item_index]
            doc_shingles = shingles[offsets[row] : offsets[row + 1]]
            similarity = item.similarity(
                doc_shingles[max(start, 0) : start + len(item.shingles)]
            )
            is_better = (
                item_index not in best_matches[row]
                or similarity > best_matches[row][item_index][2]
            )
            if similarity >= self._min_similarity and is_better:
                best_matches[row][item_index] = item.item_id, max(start, 0), similarity
        return pa.array(
            [list(leaks.values()) for leaks in best_matches], pa.list_(_LEAK)
        )

    def _placements(self, shingles: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, item index, start word in the text) for each candidate alignment."""
        for chunk_start in range(0, len(shingles), _WINDOWS_AT_A_TIME):
            bit_counts = cumulative_bit_counts(
                shingles[
                    chunk_start : chunk_start + _WINDOWS_AT_A_TIME + WINDOW_SIZES[-1]
                ]
            )
            for size, (index, item_indices, positions) in self._by_size.items():
                fingerprints = compute_window_fingerprints(
                    bit_counts[: _WINDOWS_AT_A_TIME + size], size
                )
                for window_starts, entries in index.neighbours(fingerprints):
                    window_starts += chunk_start
                    rows = np.searchsorted(offsets, window_starts, "right") - 1
                    item_starts = window_starts - offsets[rows] - positions[entries]
                    candidates = np.column_stack(
                        [rows, item_indices[entries], item_starts]
                    )
                    yield from map(
                        tuple,
                        candidates[window_starts + size <= offsets[rows + 1]].tolist(),
                    )
