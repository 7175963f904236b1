"""Purge inactive persons to limit history growth."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType

from cupel.dates import as_date
from cupel.functions.expressions import Expr, aliased_columns
from cupel.operators.joins import salted_lookup_join
from cupel.sources.dated_table import DatedTable
from cupel.sources.scratch import materialize


def purge_inactive_persons(
    zones: Sequence[DatedTable], raw: DataFrame, cutoff_date: str
) -> None:
    """Delete the rows and history entries of every cpf with no row on or after `cutoff_date`.

    Rows in both `zones` and `raw` count as activity. Null cpfs are never purged. Each zone keeps
    its schema, and only affected date partitions are rewritten. Rows on or after the cutoff are
    never deleted, so rerunning an interrupted job finds the same active persons.
    """
    as_date(cutoff_date)
    for zone in zones:
        zone.recover()
    tables = (raw, *(zone.read() for zone in zones))
    recent_cpfs = (
        df.filter(col("odate") >= cutoff_date).select("cpf") for df in tables
    )
    active_cpfs = materialize(
        reduce(DataFrame.union, recent_cpfs).distinct(), "active-persons"
    )
    for zone in zones:
        _purge_zone(zone, active_cpfs)


def history_entries(zone: DatedTable) -> Expr:
    """Return an expression for a row's history as a flat array, whether stored flat or nested."""
    return (
        "flatten(array_compact(historical_data))"
        if _has_nested_history(zone)
        else "historical_data"
    )


def _has_nested_history(zone: DatedTable) -> bool:
    return isinstance(zone.schema["historical_data"].dataType.elementType, ArrayType)


def _purge_zone(zone: DatedTable, active_cpfs: DataFrame) -> None:
    """Purge one zone. The join key is the set of cpfs a row references, usually just its own."""
    all_cpfs = f"concat(array(cpf), coalesce({history_entries(zone)}.cpf, array()))"
    join_key = aliased_columns(
        mentioned=f"sort_array(array_distinct(array_compact({all_cpfs})))"
    )

    cpf_sets = zone.read().select("odate", *join_key).distinct()
    exploded = cpf_sets.select("*", *aliased_columns(cpf="explode(mentioned)"))
    inactive = materialize(
        exploded.join(active_cpfs, "cpf", "anti"), "inactive-persons"
    )
    dates = zone.dates_in(inactive)
    if not dates:
        return
    lookup = inactive.groupBy("mentioned").agg(
        *aliased_columns(inactive="collect_set(cpf)")
    )
    df = zone.read_dates(dates).select("*", *join_key)
    history = _drop_inactive_entries("historical_data")
    if _has_nested_history(zone):
        history = f"transform(historical_data, entries -> {_drop_inactive_entries('entries')})"
    retained = salted_lookup_join(df, lookup, ["mentioned"], spread_by=["id"]).filter(
        _is_retained("cpf")
    )
    zone.rewrite(
        zone.clustered(retained.withColumn("historical_data", expr(history))), dates
    )


def _is_retained(cpf: Expr) -> Expr:
    return f"NOT coalesce(array_contains(inactive, {cpf}), false)"


def _drop_inactive_entries(entries: Expr) -> Expr:
    return f"filter({entries}, entry -> {_is_retained('entry.cpf')})"
