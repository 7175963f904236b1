"""Reprocess quarantined rows against the current review history."""

from pyspark.sql import DataFrame

from cupel.functions.expressions import all_present, aliased_columns, struct
from cupel.functions.reviews import (
    CURRENT_ROW_REVIEW,
    coalesce_review,
    review_from_struct,
)
from cupel.operators.joins import bloom_prefilter, salted_lookup_join
from cupel.operators.merge import get_fill_candidates
from cupel.schemas import REVIEW_FIELDS, SILVER, extend_schema
from cupel.sources.dated_table import DatedTable
from cupel.sources.files import Folder, escape_glob

_OUTCOMES_SCHEMA = extend_schema(SILVER, "outcome")
_APPLIED_MARKER = "_APPLIED"


def replay_outcomes(quarantine: DataFrame, silver: DataFrame) -> DataFrame:
    """Assign an `outcome` to each quarantined row.

    `superseded`: silver already has the review on the same or a later date.
    `promoted`: the person's latest published review fills every missing field, and the row is
    returned with the filled values.
    `kept`: any other row, which stays in quarantine.
    """
    prefiltered = bloom_prefilter(silver, quarantine, ["id"])
    published = prefiltered.groupBy("id").agg(
        *aliased_columns(published_odate="max(odate)")
    )
    fill_candidates = get_fill_candidates(quarantine, silver).select(
        "cpf", *aliased_columns(donor=struct(*REVIEW_FIELDS))
    )
    filled = coalesce_review(CURRENT_ROW_REVIEW, review_from_struct("donor"))
    outcome = f"""CASE
        WHEN published_odate >= odate THEN 'superseded'
        WHEN {all_present(("id", *filled.values()))} THEN 'promoted'
        ELSE 'kept' END"""
    fields = {
        name: f"IF(outcome = 'promoted', {filled[name]}, {name})" for name in filled
    }
    # Null ids and cpfs are the usual causes of quarantine, and are salted like any other hot key.
    joined = salted_lookup_join(
        quarantine, published, ["id"], spread_by=["cpf", "timestamp"]
    )
    return (
        salted_lookup_join(
            joined,
            fill_candidates,
            ["cpf"],
            spread_by=["id", "timestamp"],
            sample_from=quarantine,
        )
        .select("*", *aliased_columns(outcome=outcome))
        .select(
            "id",
            *aliased_columns(**fields),
            "segmento",
            "historical_data",
            "odate",
            "outcome",
        )
    )


def replay_quarantine(
    silver: DatedTable, quarantine: DatedTable, work_path: str
) -> DataFrame:
    """Move promoted rows to silver, leave only kept rows in quarantine, and return the outcomes.

    Outcomes are checkpointed under `work_path` before either zone is modified. To resume an
    interrupted replay, call again with the same path: the stored outcomes are reused, so already
    promoted rows cannot affect other rows. Use a new path for each new replay.
    """
    spark = silver.spark
    work_dir = Folder(spark, work_path)
    if not work_dir.exists("outcomes"):
        with work_dir.temporary("deciding") as staging_path:
            replay_outcomes(quarantine.read(), silver.read()).write.parquet(
                staging_path
            )
            work_dir.move_in(staging_path, "outcomes")
    outcomes = spark.read.schema(_OUTCOMES_SCHEMA).parquet(
        escape_glob(f"{work_path}/outcomes")
    )
    if not work_dir.exists(_APPLIED_MARKER):
        _apply_outcomes(outcomes, silver, quarantine)
        work_dir.mark(_APPLIED_MARKER)
    return outcomes


def _apply_outcomes(
    outcomes: DataFrame, silver: DatedTable, quarantine: DatedTable
) -> None:
    dates = quarantine.dates_in(outcomes.filter("outcome <> 'kept'"))
    if not dates:
        return
    existing = silver.read_dates(dates).select("id", "odate")
    silver.append(
        outcomes.filter("outcome = 'promoted'").join(existing, ["id", "odate"], "anti")
    )
    remaining = outcomes.filter("outcome = 'kept'").filter(
        outcomes["odate"].isin(dates)
    )
    quarantine.replace(quarantine.clustered(remaining), dates)
