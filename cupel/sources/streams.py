"""Streaming sources backed by directories of Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.sources.files import Folder

_MIN_ROWS_PER_FILE = 20_000


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Recursively stream existing and newly arriving files under `path`, oldest first."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    # By default, Spark skips files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def replay_as_stream(df: DataFrame, path: str, num_batches: int) -> DataFrame:
    """Write `df` to the new directory `path` and stream it back in about `num_batches` batches."""
    spark = df.sparkSession
    rows_per_batch = max(1, math.ceil(df.count() / num_batches))
    read_parallelism = min(
        spark.sparkContext.defaultParallelism, rows_per_batch // _MIN_ROWS_PER_FILE + 1
    )
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / read_parallelism)
    ).parquet(path)
    num_files = Folder(spark, path).count("*.parquet")
    return read_file_stream(
        spark, path, df.schema, max(1, math.ceil(num_files / num_batches))
    )
