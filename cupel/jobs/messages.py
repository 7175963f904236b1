"""Route the messages that other jobs send to the run log, and export finished runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType

from cupel.functions.documents import is_json_object
from cupel.functions.expressions import aliased_columns, struct
from cupel.functions.reports import client_list, is_kind
from cupel.schemas import VALIDATION_RESULTS, build_schema
from cupel.sources.files import Folder, escape_glob
from cupel.sources.json_log import JsonLog
from cupel.sources.tables import empty_table

ROUTED_MESSAGE_SCHEMA = build_schema(
    message_id=LongType(),
    destination=StringType(),
    reason=StringType(),
    document=StringType(),
    error=StringType(),
    client=ArrayType(StringType()),
)

RUN_EXPORT_SCHEMA = build_schema(
    run_id=LongType(),
    application_id=StringType(),
    source=build_schema("app"),
    valid_data=build_schema(count=LongType()),
    invalid_data=build_schema(count=LongType()),
    total_records=LongType(),
    validation_results=VALIDATION_RESULTS,
)


def route_messages(messages: DataFrame) -> DataFrame:
    """Assign each message a `destination`: `success`, `fail`, or `rejected` with a `reason`."""
    reason = f"""CASE
        WHEN {is_kind("fail")} THEN IF(error <> '', NULL, 'missing_error')
        WHEN NOT {is_kind("success")} THEN 'unknown_kind'
        WHEN coalesce(payload, '') = '' THEN 'missing_payload'
        WHEN NOT {is_json_object("payload")} THEN 'bad_json' END"""
    destination = (
        f"IF(reason IS NULL, IF({is_kind('fail')}, 'fail', 'success'), 'rejected')"
    )
    content_columns = aliased_columns(
        document="IF(destination = 'success', payload, NULL)",
        error="IF(destination = 'fail', error, NULL)",
        client=f"IF(destination = 'fail', {client_list('segments')}, NULL)",
        original=f"IF(destination = 'rejected', {struct('kind', 'payload', 'error')}, NULL)",
    )
    routed = messages.select(
        "*", *aliased_columns(reason=reason, destination=destination)
    )
    return routed.select(
        "message_id", "sent_at", "destination", "reason", *content_columns
    )


def append_new_messages(messages: DataFrame, path: str) -> None:
    """Deduplicate by `message_id` and append new messages to their `destination` partition.

    Rejected messages keep their `original` content so they can be corrected and resent.
    """
    existing_ids = read_routed_messages(messages.sparkSession, path).select(
        "message_id"
    )
    new_messages = messages.dropDuplicates(["message_id"]).join(
        existing_ids, "message_id", "anti"
    )
    route_messages(new_messages).write.parquet(
        path, mode="append", partitionBy="destination"
    )


def read_routed_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages from all three destination partitions."""
    if not Folder(spark, path).exists():
        return empty_table(spark, ROUTED_MESSAGE_SCHEMA)
    return (
        spark.read.schema(ROUTED_MESSAGE_SCHEMA)
        .parquet(escape_glob(path))
        .select(*ROUTED_MESSAGE_SCHEMA.names)
    )


def export_runs(runs: DataFrame, path: str) -> JsonLog:
    """Append one nested JSON document per finished run to the log at `path` and return the log."""
    documents = runs.filter("ended_at IS NOT NULL").select(
        "run_id",
        "application_id",
        "validation_results",
        *aliased_columns(
            source=struct(app="job"),
            valid_data=struct(count="valid_count"),
            invalid_data=struct(count="invalid_count"),
            total_records="valid_count + invalid_count",
        ),
    )
    log = JsonLog(runs.sparkSession, path, RUN_EXPORT_SCHEMA)
    log.append(documents)
    return log
