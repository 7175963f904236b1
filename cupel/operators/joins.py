"""Skew-resistant equi-joins for data where one key holds a large share of the rows."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cupel.functions.expressions import (
    Expr,
    hash_bucket,
    comma_separated,
    aliased_columns,
)

# Maximum number of hot keys to salt, which bounds the size of their broadcast. Any other key
# accounts for at most 1/MAX_HOT_KEYS of the work and is joined unsalted, with the same result.
MAX_HOT_KEYS = 10_000

# Maximum number of salt buckets per key on each side of a join.
MAX_SALTS = 4096

# Approximate row count at which a key is considered hot. Such a key is sampled about ten times.
FREQUENT_KEY_ROWS = 50_000
_SAMPLE_HITS = 10

# Bloom filter size in 64-bit words. The false positive rate is 3% with 30 million keys.
BLOOM_WORDS = 1 << 22

Salts = Mapping[int, Sequence[int]]
"""Mapping from a salt bucket count to the hashes of the hot keys that use it."""

# Output column of `hot_keys` that holds a key's number of left-side salt buckets.
LEFT_SALTS = "_left_salts"

_SALTS = {"left": LEFT_SALTS, "right": "_right_salts"}


def _route(keys: Sequence[str]) -> Expr:
    return f"xxhash64({comma_separated(keys)})"


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, allowing AQE to handle skew.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, which is not true of a side just grouped by the same keys. Adding the key hash to
    the join keys forces a separate shuffle of that smaller side. `how` is `inner`, `left`, `semi`
    or `anti`, and the keys must have the same types on both sides.
    """
    hash_columns = aliased_columns(_route=_route(keys))
    joined_df = rows.select("*", *hash_columns).join(
        lookup_df.select("*", *hash_columns), ["_route", *keys], how
    )
    return joined_df.drop("_route")


def bloom_prefilter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return rows whose keys are in `wanted`, plus false positives, without shuffling `rows`.

    Builds a Bloom filter and broadcasts its non-zero words, at most `BLOOM_WORDS`, in blocks.
    Rows with equal keys are kept or dropped together, and null is treated as a regular key.
    `how="anti"` returns exactly the rows that would otherwise be dropped.
    """
    key_hash = _route(keys)
    word_index = f"pmod(shiftright({key_hash}, 18), {BLOOM_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    words = wanted.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    slot = f"int({word_index} & 63)"
    stored_word = f"get(_words, bit_count(_used & ~shiftleft(-1L, {slot})))"
    all_bits_set = f"getbit(_used, {slot}) = 1 AND (~{stored_word} & ({bit_mask})) = 0"
    join_condition = expr(f"_block = shiftright({word_index}, 6) AND {all_bits_set}")
    return rows.join(broadcast(_pack_bloom_words(words)), join_condition, how)


def _pack_bloom_words(words: DataFrame) -> DataFrame:
    """Pack each 64-word block into one row of ordered non-zero `_words` and a `_used` slot mask.

    With one row per word, each word would take several times its size in the broadcast hash table.
    """
    block_aggs = aliased_columns(
        _used="bit_or(shiftleft(1L, int(_word & 63)))",
        _words="sort_array(collect_list(struct(_word, _bits)))._bits",
    )
    # A block's words come from different tasks, so map-side aggregation would not help.
    partitioned_df = words.select(
        "*", *aliased_columns(_block="shiftright(_word, 6)")
    ).repartition("_block")
    return partitioned_df.groupBy("_block").agg(*block_aggs)


def estimate_salts(rows: DataFrame, keys: Sequence[str]) -> Salts:
    """Estimate salt bucket counts for hot keys by running one sampling job."""
    sample_df = rows.select(*keys).sample(
        min(1.0, _SAMPLE_HITS / FREQUENT_KEY_ROWS), seed=1
    )
    return _allocate_salts(
        sample_df.groupBy(*aliased_columns(route=_route(keys))).agg(
            *aliased_columns(hits="count(*)")
        )
    )


def salts_from_counts(counts_df: DataFrame, keys: Sequence[str], count: str) -> Salts:
    """Derive salt bucket counts for hot keys from the per-key row counts in column `count`."""
    expected_hits = f"{count} * {_SAMPLE_HITS} DIV {FREQUENT_KEY_ROWS}"
    return _allocate_salts(
        counts_df.select(*aliased_columns(route=_route(keys), hits=expected_hits))
    )


def _allocate_salts(hits: DataFrame) -> Salts:
    hot_key_rows = (
        hits.filter(f"hits >= {_SAMPLE_HITS}").orderBy(expr("-hits")).head(MAX_HOT_KEYS)
    )
    salts = defaultdict(list)
    for row in hot_key_rows:
        salts[min(1 << (row.hits - 1).bit_length(), MAX_SALTS)].append(row.route)
    return salts


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
    salts: Salts | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table, salting hot keys explicitly.

    Unlike `lookup_join`, this does not rely on AQE, which barely splits highly compressible data.

    Unless `salts` is given, one job samples `rows`, or the cheaper `sample_from`, for hot keys,
    including null. Each key's bucket count scales with its size. The salt hashes `spread_by` and
    the input partition id, so exact duplicates are distributed too. Both are stable across task
    retries, and salting does not affect the result. Without hot keys, this falls back to a plain
    join, which can reuse either side's partitioning.
    """
    if salts is None:
        salts = estimate_salts(rows if sample_from is None else sample_from, keys)
    if not salts:
        return rows.join(lookup_df, list(keys), how)
    when_clauses = " ".join(
        f"WHEN {_route(keys)} IN ({comma_separated(f'{key_hash}L' for key_hash in key_hashes)}) THEN {num_buckets}"
        for num_buckets, key_hashes in salts.items()
    )
    num_buckets = f"CASE {when_clauses} ELSE 1 END"
    salt = hash_bucket([*spread_by, "spark_partition_id()"], num_buckets)
    replicated_df = lookup_df.select(
        "*", *aliased_columns(_salt=f"explode(sequence(0, {num_buckets} - 1))")
    )
    return (
        rows.select("*", *aliased_columns(_salt=salt))
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def hot_keys(counts_df: DataFrame, key: str, rows_per_bucket: int) -> DataFrame:
    """Return the keys to salt based on `left_rows` and `right_rows`, preserving other columns."""
    salts = {
        column: f"int(greatest(1, least(ceil({side}_rows / {rows_per_bucket:d}), {MAX_SALTS})))"
        for side, column in _SALTS.items()
    }
    skewed_df = counts_df.filter(
        f"greatest(left_rows, right_rows) > {rows_per_bucket:d}"
    )
    join_size_desc = expr("-(left_rows + 1D) * (right_rows + 1D)")
    top_keys_df = skewed_df.orderBy(join_size_desc, key).limit(MAX_HOT_KEYS)
    salt_columns = aliased_columns(**salts, _paired="left_rows > 0 AND right_rows > 0")
    return top_keys_df.select("*", *salt_columns).drop("left_rows", "right_rows")


def count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the rows per key on each side, in the schema that `hot_keys` expects."""
    tagged_df = left.selectExpr(key, "true AS on_left").union(
        right.selectExpr(key, "false")
    )
    return tagged_df.groupBy(key).agg(
        *aliased_columns(
            left_rows="count_if(on_left)", right_rows="count_if(NOT on_left)"
        )
    )


def _salt_and_replicate(
    rows: DataFrame,
    hot: DataFrame,
    key: str,
    spread_by: Sequence[str],
    side: str,
    other_side: str,
) -> DataFrame:
    """Assign each row a salt bucket on its side and replicate it per bucket of the other side."""
    # Null keys never match, so their rows can go to any bucket.
    num_buckets = f"IF({key} IS NULL, {MAX_SALTS}, coalesce({_SALTS[side]}, 1))"
    salt_exprs = {
        f"_{side}_bucket": hash_bucket(spread_by, num_buckets),
        f"_{other_side}_bucket": f"explode(sequence(0, coalesce({_SALTS[other_side]}, 1) - 1))",
        f"_{side}_paired": "coalesce(_paired, false)",
    }
    return rows.join(broadcast(hot), key, "left").select(
        *rows.columns, *aliased_columns(**salt_exprs)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    hot: DataFrame,
    spread_left_by: Sequence[str],
    spread_right_by: Sequence[str],
) -> DataFrame:
    """Compute `left.join(right, key, how)`, distributing each key in `hot` across many tasks.

    A hot key's rows are hashed into buckets on each side, and each pair of left and right buckets
    is joined in one task. Other keys have a single bucket and are not replicated. `how` is `inner`,
    `left`, `right` or `full`.
    """
    joined_df = _salt_and_replicate(
        left, hot, key, spread_left_by, "left", "right"
    ).join(
        _salt_and_replicate(right, hot, key, spread_right_by, "right", "left"),
        [key, "_left_bucket", "_right_bucket"],
        how,
    )
    # A replica joined to an empty bucket is not truly unmatched: its matches are in other buckets.
    is_spurious_replica = "(_left_paired <=> true) <> (_right_paired <=> true)"
    helper_columns = ("_left_bucket", "_right_bucket", "_left_paired", "_right_paired")
    return joined_df.filter(f"NOT ({is_spurious_replica})").drop(*helper_columns)


def subtract_all(rows: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Return the distinct rows absent from all `other_dfs`, using null-safe matching by column name.

    Unlike `DataFrame.subtract`, this deduplicates map-side before its only shuffle.
    """
    tagged_df = rows.selectExpr("*", "false AS _removed")
    for other_df in other_dfs:
        tagged_df = tagged_df.union(other_df.selectExpr(*rows.columns, "true"))
    deduplicated_df = tagged_df.groupBy(*rows.columns).agg(
        *aliased_columns(_removed="bool_or(_removed)")
    )
    return deduplicated_df.filter("NOT _removed").drop("_removed")
