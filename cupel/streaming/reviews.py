"""Streaming jobs for raw reviews: routing, deduplication, enrichment and current state."""

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from cupel.functions.documents import serialize_json
from cupel.functions.expressions import aliased_columns, struct
from cupel.functions.reviews import ZONE
from cupel.operators.joins import bloom_prefilter, salted_lookup_join
from cupel.operators.ranking import latest_per_key
from cupel.operators.standardize import prepare_batch
from cupel.schemas import (
    BRONZE,
    RECENCY_ORDER,
    REVIEW_FIELDS,
    extend_schema,
    build_schema,
)
from cupel.sources.keyed_table import KeyedTable
from cupel.sources.scratch import materialize
from cupel.streaming.sinks import BatchedTable, for_each_batch, upsert_updates

# These fields don't describe the review itself, so nulls can be filled from another review.
_ACCOUNT_AND_DEVICE_FIELDS = ("customer_id", "app_version", "os_version", "os")

# Versions of a review are ranked by these columns, with nulls lowest.
_VERSION_ORDER = ("timestamp", "odate", "cpf", "app", "rating", "comment")


def _bronze_subschema(*names: str) -> StructType:
    return StructType([BRONZE[name] for name in names])


def zones_table(spark: SparkSession, path: str) -> BatchedTable:
    """Return the `route_to_zones` target, partitioned by zone (silver or quarantine) and date."""
    schema = build_schema("zone", "odate", "id", *REVIEW_FIELDS, "segmento")
    return BatchedTable(spark, path, schema, ["zone", "odate"])


def batch_counts_table(zones: BatchedTable) -> BatchedTable:
    """Return the table where `route_to_zones` logs valid and invalid row counts per batch."""
    schema = build_schema(
        batch_id=LongType(), valid_count=LongType(), invalid_count=LongType()
    )
    return BatchedTable(zones.spark, f"{zones.path}/_log/counts", schema)


def route_to_zones(
    raw_df: DataFrame, target: BatchedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Standardize rows, append them to their zone, and log valid and invalid counts per batch."""
    is_valid = "zone = 'silver'"
    count_metrics = aliased_columns(
        valid_count=f"count_if({is_valid})", invalid_count=f"count_if(NOT {is_valid})"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        target.append(batch_df.observe(observation, *count_metrics), batch_id)
        log_entry = pa.Table.from_pylist([{"batch_id": batch_id, **observation.get}])
        batch_counts_table(target).append(
            target.spark.createDataFrame(log_entry), batch_id
        )

    routed_df = prepare_batch(raw_df).withColumn("zone", expr(ZONE))
    return for_each_batch(routed_df, target, checkpoint, every, write_batch)


def versions_table(spark: SparkSession, path: str) -> BatchedTable:
    """Return the target table for `deduplicate_versions`."""
    return BatchedTable(spark, path, _bronze_subschema("id", *REVIEW_FIELDS))


def deduplicate_versions(
    raw_df: DataFrame, target: BatchedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct review version once, no matter how late its duplicates arrive.

    The state store holds a 32-byte digest per version rather than the full content.
    """
    # Adding zero normalizes a rating of -0.0 to 0.0, so equal ratings hash identically.
    version_json = serialize_json(struct("id", *REVIEW_FIELDS, rating="rating + 0D"))
    digest = expr(f"unhex(sha2({version_json}, 256))")
    hashed_df = (
        raw_df.filter("id IS NOT NULL")
        .select("id", *REVIEW_FIELDS)
        .withColumn("digest", digest)
    )
    return for_each_batch(
        hashed_df.dropDuplicates(["digest"]), target, checkpoint, every
    )


def enriched_table(spark: SparkSession, path: str) -> BatchedTable:
    """Return the target table for `enrich_with_history`."""
    schema = build_schema(
        "id",
        "odate",
        "cpf",
        *_ACCOUNT_AND_DEVICE_FIELDS,
        filled=IntegerType(),
        history_rows=LongType(),
        last_rating=StringType(),
        last_timestamp=StringType(),
    )
    return BatchedTable(spark, path, schema)


def enrich_with_history(
    raw_df: DataFrame,
    history_df: DataFrame,
    target: BatchedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append rows enriched with per-person history metrics, filling null account and device fields.

    `history_df` is aggregated once, at query start, into a narrow lookup with one row per person.
    """
    latest_df = latest_per_key(
        history_df.select(*REVIEW_FIELDS),
        ["cpf"],
        RECENCY_ORDER,
        history_rows="count(*)",
    )
    last_review = struct(*_ACCOUNT_AND_DEVICE_FIELDS, "rating", "timestamp")
    lookup_df = materialize(
        latest_df.select("cpf", "history_rows", *aliased_columns(last=last_review)),
        "persons",
    )
    filled_flags = (
        f"int({name} IS NULL AND last.{name} IS NOT NULL)"
        for name in _ACCOUNT_AND_DEVICE_FIELDS
    )
    enriched_columns = aliased_columns(
        **{
            name: f"coalesce({name}, last.{name})"
            for name in _ACCOUNT_AND_DEVICE_FIELDS
        },
        filled=" + ".join(filled_flags),
        history_rows="coalesce(history_rows, 0)",
        last_rating="last.rating",
        last_timestamp="last.timestamp",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        filtered_lookup_df = bloom_prefilter(lookup_df, batch_df, ["cpf"])
        enriched_df = salted_lookup_join(
            batch_df, filtered_lookup_df, ["cpf"], spread_by=["id"]
        )
        target.append(
            enriched_df.select("id", "odate", "cpf", *enriched_columns), batch_id
        )

    projected_df = raw_df.select("id", "odate", "cpf", *_ACCOUNT_AND_DEVICE_FIELDS)
    return for_each_batch(projected_df, target, checkpoint, every, write_batch)


def latest_versions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `upsert_latest_versions`."""
    schema = extend_schema(
        _bronze_subschema("id", *_VERSION_ORDER),
        deliveries=LongType(),
        first_landed_at=TimestampNTZType(),
    )
    return KeyedTable(spark, path, schema, ["id"])


def upsert_latest_versions(
    raw_df: DataFrame, target: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each review. Late-arriving older versions never overwrite it."""
    latest_df = latest_per_key(
        raw_df.filter("id IS NOT NULL").select("id", *_VERSION_ORDER, "landed_at"),
        ["id"],
        _VERSION_ORDER,
        deliveries="count(*)",
        first_landed_at="min(landed_at)",
    )
    return upsert_updates(latest_df, target, checkpoint, every)


def rating_histories_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for `upsert_rating_histories`."""
    schema = build_schema(
        "cpf",
        row_count=LongType(),
        ratings=ArrayType(DoubleType()),
        changes=IntegerType(),
        first_timestamp=StringType(),
        last_timestamp=StringType(),
    )
    return KeyedTable(spark, path, schema, ["cpf"])


def upsert_rating_histories(
    raw_df: DataFrame, target: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each person's ratings in event-time order, regardless of arrival order.

    Duplicates are removed before the shuffle, so a person's state has one entry per output rating.
    """
    valid_df = raw_df.filter(
        "cpf IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 1 AND 5"
    )
    snapshots = f"sort_array(collect_set({struct('timestamp', 'app', 'rating')}))"
    histories_df = valid_df.groupBy("cpf").agg(
        *aliased_columns(row_count="count(*)", snapshots=snapshots)
    )
    derived_columns = aliased_columns(
        ratings="snapshots.rating",
        changes="size(filter(snapshots, (this, i) -> this.rating <> get(snapshots, i + 1).rating))",
        first_timestamp="element_at(snapshots, 1).timestamp",
        last_timestamp="element_at(snapshots, -1).timestamp",
    )
    return upsert_updates(
        histories_df.select("cpf", "row_count", *derived_columns),
        target,
        checkpoint,
        every,
    )
