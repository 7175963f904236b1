"""Repartitioning helpers that make partitioned writes produce few, evenly sized files."""

import math

from pyspark.sql import DataFrame

_MEGABYTE = 1024 * 1024
_SMALL_INPUT_BYTES = 16 * _MEGABYTE
_MIN_BYTES_PER_TASK = 2 * _MEGABYTE

# Cached data can expand severalfold during a write, and the writer has to sort all of it.
_MAX_BYTES_PER_TASK = 32 * _MEGABYTE

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes or cache statistics."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_options(df: DataFrame, rows_per_task: int) -> dict[str, str]:
    """Return Spark options with enough shuffle partitions for `df`. Triggers a count."""
    configured_partitions = int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return {
        _SHUFFLE_PARTITIONS_KEY: str(
            max(configured_partitions, math.ceil(df.count() / rows_per_task))
        )
    }


def clustered(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition `df` by its partition columns.

    Rebalancing splits large partitions and coalesces small ones. A small input would end up in
    one task that creates every directory serially, so it is repartitioned across all cores instead.
    """
    if estimate_size_bytes(df) <= _SMALL_INPUT_BYTES:
        return df.repartition(_default_parallelism(df), *partition_columns)
    return df.hint("rebalance", *partition_columns)


def coalesce_small_partitions(cached_df: DataFrame) -> DataFrame:
    """Coalesce small cached partitions without a shuffle, which Spark doesn't do automatically."""
    size_bytes = estimate_size_bytes(cached_df)
    # Coalesced partitions are uneven, so use several tasks per core to balance the load.
    target_parallelism = min(
        4 * _default_parallelism(cached_df), size_bytes // _MIN_BYTES_PER_TASK
    )
    num_partitions = max(1, target_parallelism, size_bytes // _MAX_BYTES_PER_TASK)
    return cached_df.coalesce(min(num_partitions, 2**31 - 1))
