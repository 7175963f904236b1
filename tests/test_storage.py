import os
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cupel import schemas
from cupel.schemas import build_schema
from cupel.sources import scratch
from cupel.sources.dated_table import DatedTable, read_history
from cupel.sources.raw_zone import RawZone
from tests.comparison import collect_rows
from tests.rows import make_arrow_table, bronze, make_bronze_row, make_dataframe

NOTES_SCHEMA = build_schema("id", "note", "odate")


def make_notes_df(spark, *rows: tuple):
    return make_dataframe(
        spark, NOTES_SCHEMA, *(dict(zip(NOTES_SCHEMA.names, row)) for row in rows)
    )


def make_unwritable_notes_df(spark):
    """Build a DataFrame that raises only once a write evaluates its rows."""
    note_expr = "IF(id < 3, 'new', raise_error('disk full')) AS note"
    return spark.range(4).selectExpr(
        "string(id) AS id", note_expr, "'20250401' AS odate"
    )


def read_sorted_rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


@pytest.fixture
def dated(spark, tmp_path) -> DatedTable:
    table = DatedTable(spark, str(tmp_path / "notes [all]"), NOTES_SCHEMA)
    table.append(
        make_notes_df(spark, ("a", "old", "20250401"), ("b", "old", "20250402"))
    )
    return table


def test_save_overwrites_only_target_partition(spark, dated):
    for _ in range(2):
        dated.save(make_notes_df(spark, ("c", "new", "19990101")), "20250401")
        assert read_sorted_rows(dated) == [
            ("b", "old", "20250402"),
            ("c", "new", "20250401"),
        ]
    assert {file.suffixes[-2] for file in Path(dated.path).glob("*/*.parquet")} == {
        ".snappy"
    }
    assert dated.read_dates(["20250401", "20250409"]).count() == 1


def test_saving_empty_dataframe_clears_partition(spark, dated):
    dated.save(make_notes_df(spark), "20250401")
    assert read_sorted_rows(dated) == [("b", "old", "20250402")]


def test_failed_write_preserves_existing_rows(spark, dated):
    original_rows = read_sorted_rows(dated)
    with pytest.raises(PySparkException, match="disk full"):
        dated.save(make_unwritable_notes_df(spark), "20250401")
    assert read_sorted_rows(dated) == original_rows


def test_invalid_arguments_raise_before_writing(spark, dated):
    with pytest.raises(ValueError, match="path"):
        DatedTable(spark, "", NOTES_SCHEMA)
    with pytest.raises(ValueError, match="note"):
        dated.save(make_notes_df(spark).drop("note"), "20250401")
    with pytest.raises(ValueError, match="yyyyMMdd"):
        dated.save(make_notes_df(spark), "2025-04-01")
    assert len(read_sorted_rows(dated)) == 2


def test_missing_history_is_empty_with_expected_columns(lake):
    history_df = read_history([lake.silver], "20250401")
    assert history_df.isEmpty()
    assert history_df.columns == ["id", *schemas.REVIEW_FIELDS, "segmento", "response"]


def test_raw_zone_derives_lineage_from_file_path(spark, tmp_path):
    landed_at = datetime(2025, 4, 3, 1, 30)
    for app in ("my_app_pf", "50%25 off+[é]_pj", "_hidden_pf", "pilot_pfj"):
        file = tmp_path / app / "odate=20250401" / "part.parquet"
        file.parent.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(
                [make_bronze_row(app="stored", odate="stored")], schemas.BRONZE
            ),
            file,
        )
        os.utime(file, (0, landed_at.replace(tzinfo=timezone.utc).timestamp()))
    (tmp_path / "empty_pf" / "odate=20250401").mkdir(parents=True)

    zone = RawZone(spark, str(tmp_path))
    df = zone.read(["20250401", "20250402"]).select(
        "app", "segmento", "odate", "landed_at"
    )
    assert sorted(map(tuple, df.collect())) == [
        ("50%25 off+[é]_pj", "pj", "20250401", landed_at),
        ("_hidden_pf", "pf", "20250401", landed_at),
        ("my_app_pf", "pf", "20250401", landed_at),
    ]
    assert zone.read(["20250402"]).isEmpty()
    assert zone.read(["20250402"]).dtypes == zone.read(["20250401"]).dtypes


def test_nested_files_inherit_parent_partition_date(spark, tmp_path):
    root = tmp_path / "odate=backup"
    for app, subfolder in (("a_pf", ""), ("a_pf", "hour=03"), ("b_pj", "retry")):
        folder = root / app / "odate=20250401" / subfolder
        folder.mkdir(parents=True)
        pq.write_table(
            make_arrow_table([make_bronze_row()], schemas.RAW_FILE),
            folder / "part.parquet",
        )
    df = RawZone(spark, str(root)).read(["20250401"])
    actual = sorted(map(tuple, df.select("app", "odate").collect()))
    assert actual == [("a_pf", "20250401"), ("a_pf", "20250401"), ("b_pj", "20250401")]
    assert "hour" not in df.columns


def test_app_names_with_special_characters_round_trip(spark, lake):
    apps = ["a:b_pf", "a/b_pf", "a%3Ab_pf", "a%253Ab_pf", "%:%25/_pf", "5% a=b_pf"]
    lake.bronze.land(bronze(spark, *(make_bronze_row(app=app) for app in apps)))
    assert sorted(
        row.app for row in lake.bronze.read(["20250401"]).collect()
    ) == sorted(apps)


def test_land_appends_to_existing_data(spark, lake):
    lake.bronze.land(bronze(spark, make_bronze_row(id="r1")))
    lake.bronze.land(
        bronze(
            spark, make_bronze_row(id="r2"), make_bronze_row(id="r3", odate="20250402")
        )
    )
    assert sorted(row["id"] for row in collect_rows(lake.bronze.read_everything())) == [
        "r1",
        "r2",
        "r3",
    ]
    assert os.listdir(lake.bronze.path) == ["bank_pf"]


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_space_requires_shared_checkpoint_dir_on_cluster():
    assert scratch.new_scratch_path(
        make_stub_session("yarn", "/shared/"), "x"
    ).startswith("/shared/x-")
    assert Path(scratch.get_scratch_root(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_stub_session("yarn", None))
