"""Flat exports of the lake: one Parquet table, `<name>.parquet`, per zone or log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel import schemas
from cupel.sources.files import escape_glob

TABLE_SCHEMAS = {
    "bronze_reviews": schemas.BRONZE,
    "silver_reviews": schemas.SILVER,
    "quarantine_reviews": schemas.SILVER,
    "legacy_reviews": schemas.LEGACY,
    "bronze_files": schemas.FILE_INVENTORY,
    "job_runs": schemas.JOB_RUNS,
    "run_failures": schemas.RUN_FAILURES,
    "run_messages": schemas.RUN_MESSAGES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)
