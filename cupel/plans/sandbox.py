"""Helpers for running jobs on isolated copies of the exports, and default query dates."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cupel.concurrency import run_concurrently
from cupel.jobs.lake import Lake
from cupel.sources.dated_table import DatedTable
from cupel.sources.layout import estimate_size_bytes
from cupel.sources.scratch import new_scratch_path
from cupel.sources.streams import replay_as_stream
from cupel.sources.tables import read_table
from cupel.streaming.settings import while_starting

# The first and last load dates of the backlog, and the following day.
FIRST_DATE = "20250401"
LAST_DATE = "20250407"
REPORT_DATE = "20250408"

STREAM_BATCHES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_BYTES_PER_PARTITION = 512 * 1024


def create_lake(spark: SparkSession, folder: str, *zones: str) -> Lake:
    """Create a scratch lake with only the given zones, each populated from its export."""
    lake = Lake.under(spark, new_scratch_path(spark, "lake"))
    writers = {
        "bronze": lake.bronze.land,
        "silver": lake.silver.append,
        "quarantine": lake.quarantine.append,
    }
    exports = {zone: read_table(spark, folder, f"{zone}_reviews") for zone in zones}
    run_concurrently(
        spark, *(partial(writers[zone], df) for zone, df in exports.items())
    )
    return lake


def create_dated_table(
    spark: SparkSession, schema: StructType, **options: str
) -> DatedTable:
    """Return a date-partitioned table at a new scratch path, without writing any data."""
    return DatedTable(spark, new_scratch_path(spark, "table"), schema, **options)


def save_as_dated_table(df: DataFrame) -> DatedTable:
    """Write `df` to a new date-partitioned table with the same schema."""
    table = create_dated_table(df.sparkSession, df.schema)
    table.append(df)
    return table


def run_streaming_job(
    spark: SparkSession,
    folder: str,
    table_names: Sequence[str],
    job: Callable[..., StreamingQuery],
    **job_kwargs: object,
) -> None:
    """Replay exports to a streaming job as file micro-batches and wait until all are processed."""

    def read_as_stream(name: str) -> DataFrame:
        df = read_table(spark, folder, name)
        return replay_as_stream(df, new_scratch_path(spark, "stream"), STREAM_BATCHES)

    streams = run_concurrently(
        spark, *(partial(read_as_stream, name) for name in table_names)
    )
    # Every state partition writes files in every batch, and Spark never coalesces small partitions.
    size_bytes = sum(
        estimate_size_bytes(read_table(spark, folder, name)) for name in table_names
    )
    num_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        4 + size_bytes // _MIN_BYTES_PER_PARTITION,
    )
    with while_starting(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
        query = job(
            *streams, checkpoint=new_scratch_path(spark, "checkpoint"), **job_kwargs
        )
    query.awaitTermination()
