"""Populate a pre-production lake with a sample of persons."""

from pyspark.sql import DataFrame

from cupel.functions.expressions import hash_bucket
from cupel.jobs.lake import Lake

_SAMPLE_BUCKETS = 1_000_000


def sample_persons(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all rows for about `fraction` of persons, chosen deterministically by cpf and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, got {fraction}")
    bucket = hash_bucket([f"{seed:d}L", "cpf"], _SAMPLE_BUCKETS)
    return df.filter(f"cpf IS NOT NULL AND {bucket} < {fraction * _SAMPLE_BUCKETS:.0f}")


def copy_sample(
    raw: DataFrame,
    silver: DataFrame,
    target: Lake,
    fraction: float = 0.1,
    seed: int = 42,
) -> None:
    """Copy the raw and silver rows for the same sample of persons into an empty lake.

    Sampling by person rather than by row keeps each history intact, so merges remain correct.
    """
    if not (
        target.bronze.read_everything().isEmpty() and target.silver.read().isEmpty()
    ):
        raise ValueError("The target lake already holds reviews")
    target.bronze.land(sample_persons(raw, fraction, seed))
    target.silver.append(sample_persons(silver, fraction, seed))
