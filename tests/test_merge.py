import pytest

from cupel.analytics.history import version_snapshots
from cupel.operators.merge import (
    merge_consecutive_dates,
    merge_each_date,
    merge_with_history,
)
from cupel.operators.standardize import prepare_batch
from tests.comparison import collect_rows
from tests.rows import bronze, make_silver_row, make_bronze_row, silver

EARLIER_TIMESTAMP = "2025-03-01T10:00:00"
EARLIEST_TIMESTAMP = "2025-02-01T10:00:00"


@pytest.fixture
def merge(spark):
    def run_merge(
        incoming_rows: list[dict], history_rows: list[dict], **options
    ) -> list[dict]:
        batch_df = prepare_batch(bronze(spark, *incoming_rows))
        return collect_rows(
            merge_with_history(batch_df, silver(spark, *history_rows), **options)
        )

    return run_merge


def test_history_lists_changed_reviews_per_person_deduplicated_and_sorted(merge):
    history_rows = [
        make_silver_row(id="r2", timestamp=EARLIER_TIMESTAMP, segmento=None),
        make_silver_row(id="r2", timestamp=EARLIER_TIMESTAMP, odate="20250302"),
        make_silver_row(id="r3", timestamp=EARLIEST_TIMESTAMP),
        make_silver_row(id="r4", cpf="someone else"),
    ]
    [row] = merge([make_bronze_row()], history_rows)
    entries = [
        (entry["timestamp"], entry["segmento"]) for entry in row["historical_data"]
    ]
    assert entries == [(EARLIEST_TIMESTAMP, "pf"), (EARLIER_TIMESTAMP, "pf")]


def test_change_detection_ignores_nulls_and_rating_format(merge):
    history_rows = [
        make_silver_row(rating=text) for text in ("5", " 5.00 ", "five", "4")
    ]
    [row] = merge([make_bronze_row(os=None)], history_rows)
    assert [entry["rating"] for entry in row["historical_data"]] == ["4"]
    assert row["os"] == "Android"


def test_deduplication_keeps_latest_record_intact(merge):
    duplicate_rows = [
        make_bronze_row(timestamp=EARLIER_TIMESTAMP),
        make_bronze_row(timestamp=None),
        make_bronze_row(comment="zero", os=None),
        make_bronze_row(),
    ]
    [row] = merge(duplicate_rows, [])
    assert (row["comment"], row["os"], row["historical_data"]) == ("ZERO", None, [])


def test_null_filling_can_be_disabled(merge):
    [row] = merge(
        [make_bronze_row(comment=None)],
        [make_silver_row(timestamp=EARLIER_TIMESTAMP)],
        fill_gaps=False,
    )
    assert row["comment"] is None
    assert len(row["historical_data"]) == 1


def test_rows_with_null_id_are_not_deduplicated_or_filled(spark):
    batch_df = prepare_batch(
        bronze(
            spark, make_bronze_row(id=None, os=None), make_bronze_row(id=None, os=None)
        )
    )
    rows = collect_rows(
        merge_each_date(
            batch_df, silver(spark, make_silver_row(timestamp=EARLIER_TIMESTAMP))
        )
    )
    assert [(row["os"], row["historical_data"]) for row in rows] == [(None, [])] * 2


def test_forward_fills_across_dates_excluding_rejected_rows(spark):
    batch_df = bronze(
        spark,
        make_bronze_row(
            id="r1", odate="20250401", timestamp="9", comment=None, os="rejected"
        ),
        make_bronze_row(id="r2", odate="20250402", timestamp="2", comment="second"),
        make_bronze_row(
            id="r3", odate="20250403", timestamp="3", comment=None, os="iOS"
        ),
        make_bronze_row(
            id="r4", odate="20250404", timestamp="4", comment=None, os=None
        ),
    )
    rows = collect_rows(
        merge_consecutive_dates(prepare_batch(batch_df), silver(spark)).orderBy("odate")
    )
    assert [
        (row["comment"], row["os"], len(row["historical_data"])) for row in rows
    ] == [
        (None, "rejected", 0),
        ("SECOND", "Android", 0),
        ("SECOND", "iOS", 1),
        ("SECOND", "iOS", 2),
    ]


def test_snapshot_uses_silver_fields_and_incoming_segment(spark):
    history_df = silver(
        spark,
        make_silver_row(segmento=None),
        make_silver_row(comment="OLD", odate="20250302"),
    )
    rows = collect_rows(
        version_snapshots(
            prepare_batch(bronze(spark, make_bronze_row(app="shop_pj"))), history_df
        )
    )
    entries = [
        tuple(map(row["snapshot"].get, ("comment", "app", "segmento"))) for row in rows
    ]
    assert sorted(entries) == [("OLD", "bank_pf", "pj"), ("OTIMO", "bank_pf", "pj")]
