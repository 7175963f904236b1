"""Spark options that a streaming query copies from its session at startup."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_PROVIDER_KEY = f"{_STATE_STORE_PREFIX}.providerClass"

# State is retained indefinitely, so use RocksDB instead of the default on-heap state store.
_ROCKSDB_OPTIONS = {
    _PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Prevents a thread from reading another thread's temporary overrides as the session's own config.
_QUERY_START_LOCK = RLock()


def state_store_defaults(spark: SparkSession) -> Mapping[str, str]:
    """Return the RocksDB options, unless the session already configures a state store provider."""
    return {} if spark.conf.get(_PROVIDER_KEY, None) else _ROCKSDB_OPTIONS


@contextmanager
def while_starting(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Apply `options` to queries started in the block, then restore the session config."""
    with _QUERY_START_LOCK, ExitStack() as stack:
        for key, value in options.items():
            if (original_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, original_value)
            spark.conf.set(key, value)
        yield
