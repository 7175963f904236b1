"""Column lists and declared schemas of every table that the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Customer segments, used as app folder suffixes: individuals (pf) and companies (pj).
SEGMENTS = ("pf", "pj")

# The fields that make up a review. Changes to them are tracked, and silver requires them all.
REVIEW_FIELDS = (
    "customer_id",
    "cpf",
    "app",
    "rating",
    "timestamp",
    "comment",
    "app_version",
    "os_version",
    "os",
)

# The fields that the null check reports on.
CRITICAL_FIELDS = ("customer_id", "cpf", "rating", "app", "timestamp", "comment")

# Sort keys for review recency, compared as strings with nulls first. The latest review sorts last.
RECENCY_ORDER = (
    "timestamp",
    *(field for field in REVIEW_FIELDS if field != "timestamp"),
)


def build_schema(*string_fields: str, **typed_fields: DataType) -> StructType:
    """Build a schema of nullable fields, with `string_fields` followed by `typed_fields`."""
    field_types = dict.fromkeys(string_fields, StringType()) | typed_fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def extend_schema(
    schema: StructType, *string_fields: str, **typed_fields: DataType
) -> StructType:
    """Return a copy of `schema` with the given fields appended."""
    return StructType(
        schema.fields + build_schema(*string_fields, **typed_fields).fields
    )


RAW_FILE = build_schema(
    "id",
    "customer_id",
    "cpf",
    "age",
    "os",
    "os_version",
    "country",
    "app_version",
    rating=DoubleType(),
    votes_count=LongType(),
    timestamp=StringType(),
    comment=StringType(),
)

BRONZE = extend_schema(RAW_FILE, "app", "odate", landed_at=TimestampNTZType())

SNAPSHOT = build_schema(
    "customer_id",
    "cpf",
    "app",
    "comment",
    "segmento",
    "rating",
    "timestamp",
    "app_version",
    "os_version",
    "os",
)

# The quarantine table uses the same schema.
SILVER = build_schema(
    "id",
    *REVIEW_FIELDS,
    "segmento",
    historical_data=ArrayType(SNAPSHOT),
    odate=StringType(),
)

LEGACY_SNAPSHOT = build_schema(
    "customer_id",
    "cpf",
    "app",
    "segmento",
    "comment",
    "rating",
    "timestamp",
    "app_version",
    "os_version",
    "os",
)

LEGACY = build_schema(
    "id",
    *REVIEW_FIELDS,
    "age",
    "country",
    "ip_address",
    "votes_count",
    historical_data=ArrayType(ArrayType(LEGACY_SNAPSHOT)),
    odate=StringType(),
)

FILE_INVENTORY = build_schema(
    "file_path", size_bytes=LongType(), modified_at=TimestampNTZType()
)

CHECK_NAMES = ("duplicate_check", "null_check", "type_consistency_check")

CHECK_RESULT = build_schema("message", status=BooleanType(), code=IntegerType())

VALIDATION_RESULTS = build_schema(**dict.fromkeys(CHECK_NAMES, CHECK_RESULT))

JOB_RUNS = build_schema(
    run_id=LongType(),
    application_id=StringType(),
    job=StringType(),
    env=StringType(),
    odate=StringType(),
    started_at=TimestampNTZType(),
    ended_at=TimestampNTZType(),
    valid_count=LongType(),
    invalid_count=LongType(),
    segments=ArrayType(StringType()),
    validation_results=VALIDATION_RESULTS,
)

RUN_MESSAGES = build_schema(
    message_id=LongType(),
    sent_at=TimestampNTZType(),
    kind=StringType(),
    payload=StringType(),
    error=StringType(),
    segments=ArrayType(StringType()),
)

# Dashboards depend on these report keys. `sigla` is the owning team and `projeto` is its project.
SUCCESS_REPORT = build_schema(
    "odate",
    "application_id",
    owner=build_schema("sigla", "projeto", "layer_lake"),
    valid_data=build_schema(count=LongType(), percentage=DoubleType()),
    invalid_data=build_schema(count=LongType(), percentage=DoubleType()),
    total_records=LongType(),
    total_processing_time=StringType(),
    validation_results=VALIDATION_RESULTS,
    success_count=IntegerType(),
    error_count=IntegerType(),
    type_client=StringType(),
    source=build_schema("app", "search"),
    _ts=build_schema("start_ts", "end_ts"),
    timestamp=StringType(),
)

_FAILURE_FIELDS = build_schema(
    "timestamp",
    "layer",
    "project",
    "job",
    "priority",
    "tower",
    client=ArrayType(StringType()),
    error=StringType(),
)

FAILURE_REPORT = StructType([*build_schema("odate"), *_FAILURE_FIELDS])

RUN_FAILURES = StructType([*build_schema(failure_id=LongType()), *_FAILURE_FIELDS])
