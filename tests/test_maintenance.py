"""Jobs that modify stored tables must be idempotent and safe to rerun after any interruption."""

from pathlib import Path

import pytest

from cupel.jobs import current, messages, purge, repair, replay, sampling
from cupel.plans.storage import CURRENT_REVIEWS_UPSERT_SQL, MIGRATE_LEGACY_HISTORY_SQL
from cupel.sources.dated_table import DatedTable
from cupel.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.faults import stopping
from tests.rows import bronze, make_silver_row, make_bronze_row, silver


def read_sorted_rows(table, *columns: str) -> list[tuple]:
    return sorted(map(tuple, table.read().select(*columns).collect()), key=str)


def test_repair_interrupted_during_partition_swap_loses_no_rows(spark, lake, tmp_path):
    valid_row = make_silver_row(id="sound", odate="20250302")
    lake.silver.append(
        silver(
            spark, make_silver_row(segmento=None), make_silver_row(id=None), valid_row
        )
    )
    lake.quarantine.append(silver(spark, make_silver_row(id="rejected")))

    def simulate_partition_loss(*_) -> None:
        Path(lake.silver.path, "odate=20250301").rename(tmp_path / "swapped out")

    with stopping(DatedTable, "replace", after=simulate_partition_loss):
        repair.repair_silver(lake.silver, lake.quarantine)
    repair.repair_silver(lake.silver, lake.quarantine)

    assert read_sorted_rows(lake.silver, "id", "segmento") == [
        ("r1", "pf"),
        ("sound", "pf"),
    ]
    assert read_sorted_rows(lake.quarantine, "id") == [("rejected",), (None,)]


def test_repair_retry_quarantines_row_once_and_is_idempotent(spark, lake):
    lake.silver.append(
        silver(spark, make_silver_row(id=None), make_silver_row(odate="20250302"))
    )
    with stopping(DatedTable, "rewrite"):
        repair.repair_silver(lake.silver, lake.quarantine)
    assert repair.repair_silver(lake.silver, lake.quarantine) == ["20250301"]
    assert repair.repair_silver(lake.silver, lake.quarantine) == []
    assert read_sorted_rows(lake.silver, "odate") == [("20250302",)]
    assert read_sorted_rows(lake.quarantine, "id") == [(None,)]


def test_interrupted_purge_completes_on_rerun_and_skips_unaffected_partitions(
    spark, lake
):
    referencing_row = make_silver_row(
        odate="20250202", historical_data=[{"cpf": "gone"}, None, {"cpf": None}]
    )
    rows = [
        make_silver_row(cpf="gone", odate="20250201"),
        referencing_row,
        make_silver_row(),
    ]
    lake.silver.append(silver(spark, *rows))
    unaffected_files = sorted(Path(lake.silver.path, "odate=20250301").iterdir())

    with stopping(DatedTable, "clear"):
        purge.purge_inactive_persons([lake.silver], bronze(spark), "20250301")
    purge.purge_inactive_persons([lake.silver], bronze(spark), "20250301")

    remaining_rows = read_sorted_rows(lake.silver, "odate", "historical_data.cpf")
    assert remaining_rows == [("20250202", [None, None]), ("20250301", [])]
    assert (
        sorted(Path(lake.silver.path, "odate=20250301").iterdir()) == unaffected_files
    )


def test_resumed_replay_matches_uninterrupted_run(spark, lake, tmp_path):
    lake.silver.append(silver(spark, make_silver_row(id="known", odate="20250303")))
    rejected_rows = [
        make_silver_row(id="twice", odate="20250301", cpf=None),
        make_silver_row(id="twice", odate="20250303", os=None),
        make_silver_row(id="known", odate="20250302", os=None),
    ]
    lake.quarantine.append(silver(spark, *rejected_rows))
    work_dir = str(tmp_path / "work")

    with stopping(DatedTable, "replace"):
        replay.replay_quarantine(lake.silver, lake.quarantine, work_dir)
    for _ in range(2):
        outcomes = replay.replay_quarantine(
            lake.silver, lake.quarantine, work_dir
        ).collect()
        assert sorted(row.outcome for row in outcomes) == [
            "kept",
            "promoted",
            "superseded",
        ]
        assert read_sorted_rows(lake.silver, "id", "os") == [
            ("known", "Android"),
            ("twice", "Android"),
        ]
        assert read_sorted_rows(lake.quarantine, "id", "odate") == [
            ("twice", "20250301")
        ]


def test_legacy_migration_is_idempotent(spark, lake, awkward_tables):
    for _ in range(2):
        repair.migrate_legacy(
            read_table(spark, awkward_tables, "legacy_reviews"), lake.silver
        )
    assert_matches_sql(lake.silver.read(), MIGRATE_LEGACY_HISTORY_SQL, awkward_tables)


def test_upsert_is_idempotent_and_order_independent(spark, awkward_tables, tmp_path):
    incoming_df = read_table(spark, awkward_tables, "bronze_reviews")
    target = current.current_reviews_table(spark, str(tmp_path))
    for date_filter in (
        "odate > '20250402'",
        "odate <= '20250402'",
        "odate = '20250407'",
    ):
        current.seed_current_reviews(
            target, read_table(spark, awkward_tables, "silver_reviews")
        )
        current.upsert_current_reviews(target, incoming_df.filter(date_filter))
    assert_matches_sql(target.read(), CURRENT_REVIEWS_UPSERT_SQL, awkward_tables)


def test_append_deduplicates_messages_across_batches(spark, awkward_tables, tmp_path):
    incoming_df = read_table(spark, awkward_tables, "run_messages")
    path = str(tmp_path / "log")
    for batch_filter in ("message_id < 50", "message_id > 20", "true"):
        messages.append_new_messages(incoming_df.filter(batch_filter), path)
    stored_ids = sorted(
        row.message_id for row in messages.read_routed_messages(spark, path).collect()
    )
    assert stored_ids == sorted({row.message_id for row in incoming_df.collect()})


def test_copy_sample_rejects_non_empty_target_lake(spark, lake):
    lake.bronze.land(bronze(spark, make_bronze_row()))
    with pytest.raises(ValueError, match="already holds"):
        sampling.copy_sample(bronze(spark), silver(spark), lake)
