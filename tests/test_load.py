import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cupel.sources.dated_table import DatedTable
from cupel.sources.layout import coalesce_small_partitions, estimate_size_bytes
from cupel.sources.tables import read_table
from tests.rows import bronze, make_bronze_row, silver


def collect_zone_rows(lake) -> list[tuple]:
    df = lake.read_zones().selectExpr("odate", "zone", "id", "size(historical_data)")
    return sorted(map(tuple, df.collect()))


def documents(log) -> list[dict]:
    files = Path(log.path).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def make_daily_reviews(*days: int) -> list[dict]:
    return [
        make_bronze_row(id=f"r{day}", odate=f"2025040{day}", timestamp=f"day {day}")
        for day in days
    ]


@pytest.fixture
def caches(spark, monkeypatch) -> list:
    """Capture storage info for the RDDs a load has cached each time it writes a zone."""
    cached_rdds = []
    original_replace = DatedTable.replace
    preexisting_rdd_ids = set(spark._jsc.getPersistentRDDs())

    def replace_spy(*args) -> None:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        storage_info = spark._jsc.sc().getRDDStorageInfo()
        cached_rdds.extend(
            info for info in storage_info if info.id() not in preexisting_rdd_ids
        )
        original_replace(*args)

    monkeypatch.setattr(DatedTable, "replace", replace_spy)
    return cached_rdds


def test_coalescing_large_table_does_not_create_oversized_partitions(spark):
    df = spark.range(0, 2**31, numPartitions=1024)
    assert (
        estimate_size_bytes(df) / coalesce_small_partitions(df).rdd.getNumPartitions()
        <= 64 * 2**20
    )
