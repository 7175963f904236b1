"""Validate any date-partitioned table as is, without merging or filling missing values."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from cupel.concurrency import run_concurrently
from cupel.functions.expressions import aliased_columns
from cupel.operators.validation import (
    REVIEW_RULES,
    ValidationRules,
    find_duplicate_keys,
    run_checks,
    with_rejection_reasons,
)
from cupel.sources.dated_table import DatedTable
from cupel.sources.layout import clustered
from cupel.sources.scratch import materialize

_log = logging.getLogger(__name__)


class SplitResult(NamedTuple):
    """The valid and invalid output tables, plus the check results for each date written."""

    valid: DatedTable
    invalid: DatedTable
    checks: DataFrame


def validate_and_split(
    df: DataFrame, path: str, rules: ValidationRules = REVIEW_RULES
) -> SplitResult:
    """Write each row and its `reasons` to the `zone=valid` or `zone=invalid` partition of `path`.

    A single write covers both zones and overwrites the dates present in `df`. Failed checks are
    logged but do not fail the job.
    """
    if not path.strip():
        raise ValueError("The target path must not be empty")
    spark = df.sparkSession
    duplicate_keys = materialize(
        find_duplicate_keys(df, rules.key, ["odate"]), "repeated-keys"
    )
    validated = with_rejection_reasons(df, rules, ["odate"], duplicate_keys)
    routed = validated.selectExpr(
        "*", "IF(size(reasons) = 0, 'valid', 'invalid') AS zone"
    )
    tables = {
        zone: DatedTable(spark, f"{path}/zone={zone}", validated.schema)
        for zone in ("valid", "invalid")
    }
    written_dates = Observation()
    metrics = {
        zone: f"collect_set(IF(zone = '{zone}', odate, NULL))" for zone in tables
    }
    observed = clustered(routed, "zone", "odate").observe(
        written_dates, *aliased_columns(**metrics)
    )
    writer = observed.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        "zone", "odate"
    )
    checks, _ = run_concurrently(
        spark,
        run_checks(df, rules, ["odate"], repeated=duplicate_keys).toArrow,
        lambda: writer.parquet(path, mode="overwrite", compression="snappy"),
    )
    if all_dates := set(checks["odate"].to_pylist()):
        for zone, table in tables.items():
            table.clear(all_dates.difference(written_dates.get[zone]))
    for check in checks.to_pylist():
        _log.info("%(odate)s %(check_name)s: %(code)d %(message)s", check)
    return SplitResult(**tables, checks=spark.createDataFrame(checks))
