"""Raw ingestion reports: path lineage, source availability, ingestion lag and resubmissions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cupel.functions.expressions import (
    all_present,
    comma_separated,
    aliased_columns,
    struct,
    text_array,
)
from cupel.functions.paths import (
    app_of_path,
    has_segment,
    odate_of_path,
    segment_of_app,
)
from cupel.functions.times import parse_iso_time, parse_load_date, seconds_between
from cupel.operators.ordered import values_at_ranks, with_sessions

_HOUR = 3600
_DAY = 24 * _HOUR
_WEEK = 7 * _DAY

_PARTITION_PATH_PATTERN = r"r'/([^/]*)/odate=([0-9]{8})/([^/]*)\z'"

# The rank error of an approximate quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000


def path_lineage(files: DataFrame) -> DataFrame:
    """Derive each file's app, segment and load date from its path, plus its delay in days."""
    parsed = files.select(
        "*",
        *aliased_columns(
            app=app_of_path("file_path"), odate=odate_of_path("file_path")
        ),
    )
    return parsed.select(
        "file_path",
        "app",
        *aliased_columns(
            segmento=segment_of_app("app", otherwise="''"),
            load_date=parse_load_date("odate"),
            days_late="datediff(CAST(modified_at AS DATE), load_date)",
        ),
    )


def source_availability(files: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Report whether each app's partition is `present`, `empty` or `missing` for each of `dates`.

    A partition is empty if it contains only markers, checksums, partial copies or zero-byte files.
    """
    path_parts = {
        name: f"regexp_extract(file_path, {_PARTITION_PATH_PATTERN}, {group})"
        for group, name in enumerate(("app", "odate", "name"), start=1)
    }
    is_data = "endswith(name, '.parquet') AND left(name, 1) NOT IN ('_', '.') AND size_bytes > 0"
    partition_stats = struct(
        data_files=f"count_if({is_data})",
        data_bytes=f"sum(size_bytes) FILTER (WHERE {is_data})",
        other_files=f"count_if(NOT ({is_data}))",
        last_landed_at=f"max(modified_at) FILTER (WHERE {is_data})",
    )
    app_partitions = (
        files.select("size_bytes", "modified_at", *aliased_columns(**path_parts))
        .filter(has_segment("app"))
        .groupBy("app", "odate")
        .agg(*aliased_columns(folder=partition_stats))
        .groupBy("app")
        .agg(
            *aliased_columns(
                folders="map_from_entries(collect_list(struct(odate, folder)))"
            )
        )
    )
    app_dates = app_partitions.select(
        "*", *aliased_columns(odate=f"explode({text_array(dates)})")
    )
    return app_dates.select(
        "app", "odate", *aliased_columns(folder="try_element_at(folders, odate)")
    ).select(
        "app",
        "odate",
        *aliased_columns(
            status="IF(folder IS NULL, 'missing', IF(folder.data_files > 0, 'present', 'empty'))",
            data_files="coalesce(folder.data_files, 0)",
            data_bytes="coalesce(folder.data_bytes, 0)",
            other_files="coalesce(folder.other_files, 0)",
            last_landed_at="folder.last_landed_at",
        ),
    )


def _with_ingestion_lag(raw: DataFrame) -> DataFrame:
    """Compute `lag` in seconds from event time to landing, and `delay`, the lag if non-negative.

    Both are null if the timestamp can't be parsed.
    """
    lag = seconds_between(parse_iso_time("timestamp"), "landed_at")
    return raw.select(
        "app", "odate", *aliased_columns(lag=lag, delay="IF(lag >= 0, lag, NULL)")
    )


def delivery_lag(raw: DataFrame) -> DataFrame:
    """Return row counts by ingestion lag bucket and the exact median lag per app and load date."""
    lags = _with_ingestion_lag(raw)
    bucket_counts = lags.groupBy("app", "odate").agg(
        *aliased_columns(
            row_count="count(*)",
            unreadable="count_if(lag IS NULL)",
            future="count_if(lag < 0)",
            within_hour=f"count_if(lag >= 0 AND lag < {_HOUR})",
            within_day=f"count_if(lag >= {_HOUR} AND lag < {_DAY})",
            within_week=f"count_if(lag >= {_DAY} AND lag < {_WEEK})",
            older=f"count_if(lag >= {_WEEK})",
        )
    )
    middle_values = values_at_ranks(
        lags, ["app", "odate"], "delay", lower="(n + 1) DIV 2", upper="n DIV 2 + 1"
    )
    medians = middle_values.select(
        "app", "odate", *aliased_columns(median_lag_seconds="double(lower + upper) / 2")
    )
    return bucket_counts.join(medians, ["app", "odate"], "left")


def approx_lag_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each app's non-negative lags in one pass using quantile sketches."""
    probabilities = comma_separated(
        f"{percentile / 100}D" for percentile in percentiles
    )
    estimates = f"percentile_approx(double(delay), array({probabilities}), {_QUANTILE_ACCURACY})"
    lags_by_app = _with_ingestion_lag(raw).groupBy("app")
    pairs = f"arrays_zip(array({comma_separated(map(str, percentiles))}), estimates)"
    return (
        lags_by_app.agg(*aliased_columns(row_count="count(delay)", estimates=estimates))
        .selectExpr("app", "row_count", f"inline({pairs}) AS (percentile, lag_seconds)")
        .select("app", "percentile", "row_count", "lag_seconds")
    )


def resubmitted_reviews(raw: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Find sessions in which a person submitted the same comment on an app under multiple ids."""
    session_keys = ["cpf", "app", "comment"]
    valid_rows = raw.filter(all_present((*session_keys, "id")))
    submissions = valid_rows.select(
        *session_keys, "id", *aliased_columns(sent_at=parse_iso_time("timestamp"))
    )
    sessionized = with_sessions(
        submissions.distinct(),
        session_keys,
        ["sent_at", "id"],
        max_gap_seconds,
        sample_from=submissions,
    )
    metrics = aliased_columns(
        last_at="max(sent_at)", ids="count(DISTINCT id)", first_id="min(id)"
    )
    return (
        sessionized.groupBy(*session_keys, *aliased_columns(first_at="session_start"))
        .agg(*metrics)
        .filter("ids > 1")
    )
