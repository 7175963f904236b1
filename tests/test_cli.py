import time
from pathlib import Path

import pytest

from cupel.cli import main
from cupel.dates import today
from cupel.jobs.lake import LAYOUT, Lake
from tests.rows import bronze, make_silver_row, make_bronze_row, silver


@pytest.fixture
def root(lake) -> str:
    return str(Path(lake.silver.path).parent)


def test_daily_loads_today_by_default(spark, lake, root):
    lake.bronze.land(
        bronze(spark, make_bronze_row(odate=today()), make_bronze_row(id="earlier"))
    )
    main(["daily", "--lake", root, "--env", "prod", "--team", "apps"])
    assert [row.id for row in lake.silver.read().collect()] == ["r1"]
    assert [report.owner.sigla for report in lake.success_log.read().collect()] == [
        "apps"
    ]


def test_stream_ingests_new_bronze_files(spark, lake, root, tmp_path):
    command = [
        "stream",
        "--lake",
        root,
        "--first",
        "20250401",
        "--checkpoint",
        str(tmp_path / "c"),
    ]
    lake.bronze.land(
        bronze(
            spark,
            make_bronze_row(app="my app_pf", odate="20250402"),
            make_bronze_row(app="lab_test"),
        )
    )
    main(command)
    lake.bronze.land(bronze(spark, make_bronze_row(id="late", app="shop_pj")))
    main(command)
    rows = (
        lake.silver.read().selectExpr("odate", "app", "size(historical_data)").collect()
    )
    assert sorted(map(tuple, rows)) == [
        ("20250401", "shop_pj", 0),
        ("20250402", "my app_pf", 1),
    ]


def test_daily_supports_per_dataset_paths_and_transliteration(spark, tmp_path):
    dataset_paths = {dataset: str(tmp_path / f"own {dataset}") for dataset in LAYOUT}
    lake = Lake.under(spark, **dataset_paths)
    lake.bronze.land(bronze(spark, make_bronze_row(comment="Очень хорошо")))
    command = ["daily", "--env", "prod", "--run-date", "20250401"]
    command += [
        f"--{dataset.replace('_', '-')}={path}"
        for dataset, path in dataset_paths.items()
    ]
    for options, comment in (([], " "), (["--transliterate"], "OCHEN KHOROSHO")):
        main(command + options)
        assert [row.comment for row in lake.silver.read().collect()] == [comment]
    with pytest.raises(SystemExit, match="2"):
        main(command[:-1])


def test_same_day_late_files_are_loaded_only_once(spark, lake, root):
    load_date = today()
    options = [
        "--lake",
        root,
        "--env",
        "prod",
        "--first",
        load_date,
        "--last",
        load_date,
    ]
    main(["backfill", *options])
    lake.bronze.land(bronze(spark, make_bronze_row(odate=load_date)))
    time.sleep(1)
    for _ in range(2):
        main(["late-files", *options])
        assert (lake.silver.read().count(), lake.success_log.read().count()) == (1, 2)


def test_rebuild_and_purge(spark, lake, root):
    rows = [
        make_silver_row(),
        make_silver_row(id="r2", comment="NEW", odate="20250320"),
        make_silver_row(cpf="gone"),
    ]
    lake.silver.append(silver(spark, *rows))
    main(["rebuild", "--lake", root])
    main(["purge", "--lake", root, "--cut-off", "20250310"])
    remaining_rows = (
        lake.silver.read().selectExpr("id", "cpf", "size(historical_data)").collect()
    )
    assert sorted(map(tuple, remaining_rows)) == [
        ("r1", "person-1", 0),
        ("r2", "person-1", 1),
    ]


def test_sample_copies_both_zones(spark, lake, root, tmp_path):
    lake.bronze.land(bronze(spark, make_bronze_row(), make_bronze_row(cpf=None)))
    lake.silver.append(silver(spark, make_silver_row()))
    main(
        ["sample", "--lake", root, "--target", str(tmp_path / "pre"), "--fraction", "1"]
    )
    target_lake = Lake.under(spark, str(tmp_path / "pre"))
    assert (
        target_lake.bronze.read(["20250401"]).count(),
        target_lake.silver.read().count(),
    ) == (1, 1)


def test_query_writes_its_result(spark, small_tables, tmp_path):
    main(
        [
            "query",
            "preview_rows",
            "--tables",
            small_tables,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


@pytest.mark.parametrize(
    "options", [[], ["--env", "test"], ["--env", "pre", "--run-date", "now"]]
)
def test_invalid_arguments_exit_with_usage_error(root, options):
    with pytest.raises(SystemExit, match="2"):
        main(["daily", "--lake", root, *options])
