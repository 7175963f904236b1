"""Exact corpus token counts and a unigram language model with add-one smoothing.

Frequent tokens would skew a join, so they are resolved map-side from a size-limited lookup table.
Only rare tokens are joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cupel.functions.expressions import aliased_columns
from cupel.llm.batches import counts_to_offsets, iter_text_chunks
from cupel.llm.subwords import WORD_PIECE_BYTES, Tokens, tokens_of
from cupel.operators.joins import salted_lookup_join
from cupel.sources.scratch import materialize

# Limits on token count and bytes per token for the lookup table shipped to every task.
MAX_FREQUENT_TOKENS = 1 << 20
_MAX_FREQUENT_BYTES = 32

# Counts are ranked in log-scale buckets: four per doubling, at most 256 in total.
_STEP = "int(4 * log2(count))"

TALLY_FIELDS = (
    "n_tokens: bigint, n_frequent: bigint, frequent_sum: double, rare: array<string>"
)


@dataclass(frozen=True)
class TokenCounts:
    """Frequent and rare (`token`, `count`) tables, plus the total and distinct token counts."""

    frequent: pa.Table
    rare: DataFrame
    total: int
    distinct: int


def count_tokens(texts: DataFrame) -> TokenCounts:
    """Count the tokens in a DataFrame with one text column, using map-side pre-aggregation."""

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in map(
                tokens_of, iter_text_chunks(batch.column(0), WORD_PIECE_BYTES)
            ):
                yield pa.record_batch(
                    {"token": tokens.distinct, "n": np.bincount(tokens.indexes)}
                )

    partial_counts = texts.mapInArrow(count_per_chunk, "token string, n bigint")
    counts = materialize(
        partial_counts.groupBy("token").agg(*aliased_columns(count="sum(n)")),
        "token-counts",
    )
    histogram = counts.groupBy(*aliased_columns(step=_STEP)).agg(
        *aliased_columns(tokens="count(*)", total="sum(count)")
    )
    buckets = sorted(histogram.collect(), reverse=True)
    cumulative_sizes = accumulate(bucket.tokens for bucket in buckets)
    over_limit = (
        bucket.step
        for bucket, size in zip(buckets, cumulative_sizes)
        if size > MAX_FREQUENT_TOKENS
    )
    is_frequent = f"{_STEP} > {next(over_limit, -1)} AND octet_length(token) <= {_MAX_FREQUENT_BYTES}"
    return TokenCounts(
        frequent=counts.filter(is_frequent).toArrow().combine_chunks(),
        rare=counts.filter(f"NOT ({is_frequent})"),
        total=sum(bucket.total for bucket in buckets),
        distinct=sum(bucket.tokens for bucket in buckets),
    )


def lookup_token_indices(frequent: pa.Table, tokens: Tokens) -> np.ndarray:
    """Return each distinct token's index in `frequent`, or -1. Only the smaller side is indexed."""
    matches = pc.index_in(frequent["token"], tokens.distinct)
    indices = np.full(len(tokens.distinct), -1)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(
        matches.is_valid().to_numpy()
    )
    return indices


def compute_token_stats(
    tokens: Tokens, frequent: pa.Table, indices: np.ndarray
) -> dict[str, pa.Array]:
    """Compute `TALLY_FIELDS` for each text.

    `frequent_sum` is the sum of log10(count + 1) over frequent tokens, and `rare` lists the rest.
    """
    corpus_counts = frequent["count"].take(pa.array(indices, mask=indices < 0))
    log_counts = np.log10(corpus_counts.fill_null(0).to_numpy() + 1).take(
        tokens.indexes
    )
    offsets = counts_to_offsets(tokens.counts)
    rare_positions = np.flatnonzero(log_counts == 0)
    rare_offsets = np.searchsorted(rare_positions, offsets)
    return {
        "n_tokens": pa.array(np.diff(offsets)),
        "n_frequent": pa.array(np.diff(offsets - rare_offsets)),
        "frequent_sum": pa.array(np.add.reduceat(log_counts, offsets[:-1])),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, tokens.distinct.take(tokens.indexes[rare_positions])
        ),
    }


def compute_unigram_scores(
    stats_df: DataFrame, key: str, counts: TokenCounts
) -> DataFrame:
    """Return `n_tokens`, `n_known`, `train_tokens` and `base_score` for each `key` in `stats_df`.

    The score is the sum of log10((count + 1) / (total + distinct + 1)) over all tokens.
    """
    rare_tokens_df = stats_df.selectExpr(key, "explode(rare) AS token")
    rare_stats_df = (
        salted_lookup_join(rare_tokens_df, counts.rare, ["token"], "inner", [key])
        .groupBy(key)
        .agg(*aliased_columns(known="count(*)", rare_sum="sum(log10(count + 1))"))
    )
    log_denominator = f"log10({counts.total + counts.distinct + 1})"
    return stats_df.join(rare_stats_df, key, "left").select(
        key,
        "n_tokens",
        *aliased_columns(
            n_known="n_frequent + coalesce(known, 0)",
            train_tokens=f"{counts.total}L",
            base_score=f"frequent_sum + coalesce(rare_sum, 0) - n_tokens * {log_denominator}",
        ),
    )
