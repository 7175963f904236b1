import pytest
from pyspark.sql.types import DoubleType, IntegerType

from cupel.jobs.split import validate_and_split
from cupel.operators.conform import align_to_schema, add_missing_columns
from cupel.operators.validation import (
    ValidationRules,
    run_checks,
    with_rejection_reasons,
)
from cupel.schemas import build_schema
from tests.comparison import collect_rows
from tests.rows import bronze, make_silver_row, make_bronze_row, silver, make_dataframe


def get_check_codes(df, *rules) -> list[int]:
    return [check["code"] for check in collect_rows(run_checks(df, *rules))]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], [200, 200, 200]),
        (
            [
                make_silver_row(rating="5"),
                make_silver_row(id=None),
                make_silver_row(id=None, os=None),
            ],
            [200, 200, 200],
        ),
        ([make_silver_row(), make_silver_row()], [409, 200, 200]),
        ([make_silver_row(cpf=None)], [200, 400, 200]),
        ([make_silver_row(rating="five")], [200, 200, 400]),
    ],
)
def test_checks_pass_and_fail_independently(spark, rows, expected):
    assert get_check_codes(silver(spark, *rows)) == expected


def test_numeric_ratings_must_be_in_integer_range(spark):
    valid_ratings = [-1.0, 2147483647.9, -2147483648.9]
    invalid_ratings = [None, float("nan"), float("inf"), 2147483648.0, -2147483649.0]
    df = bronze(
        spark,
        *(make_bronze_row(rating=rating) for rating in valid_ratings + invalid_ratings)
    )
    [check] = collect_rows(run_checks(df, checks=["type_consistency_check"]))
    assert check["offenders"] == len(invalid_ratings)


def test_rules_apply_to_any_table(spark):
    orders = [
        {"order_no": "1", "amount": "7"},
        {"order_no": "1", "buyer": "", "amount": "n/a"},
    ]
    df = make_dataframe(spark, build_schema("order_no", "buyer", "amount"), *orders)
    rules = ValidationRules(
        "order_no", ["buyer"], ["buyer"], "amount", False, reject_non_numeric=True
    )
    reasons = [
        row["reasons"] for row in collect_rows(with_rejection_reasons(df, rules))
    ]
    assert reasons == [["null_buyer"], ["non_numeric_amount"]]
    assert get_check_codes(df, rules) == [409, 400, 400]


def test_split_rerun_removes_stale_rejected_rows(spark, tmp_path):
    invalid_df = bronze(
        spark,
        make_bronze_row(),
        make_bronze_row(),
        make_bronze_row(odate="20250402", cpf=None),
    )
    first_run = validate_and_split(invalid_df, str(tmp_path))
    assert sorted(check["code"] for check in collect_rows(first_run.checks)) == [
        200
    ] * 4 + [400, 409]
    assert (first_run.valid.read().count(), first_run.invalid.read().count()) == (0, 3)

    valid_table, invalid_table, _ = validate_and_split(
        bronze(spark, make_bronze_row()), str(tmp_path)
    )
    assert [row["odate"] for row in collect_rows(valid_table.read())] == ["20250401"]
    assert [row["reasons"] for row in collect_rows(invalid_table.read())] == [
        ["null_cpf"]
    ]


def test_align_to_schema_casts_reorders_and_drops_columns(spark):
    schema = build_schema(
        "votes_count", rating=IntegerType(), age=IntegerType(), id=DoubleType()
    )
    df = align_to_schema(
        bronze(spark, make_bronze_row(rating=4.7, age="forty")), schema
    )
    assert collect_rows(df) == [
        {"votes_count": "0", "rating": 4, "age": None, "id": "r1"}
    ]


def test_align_to_schema_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="response"):
        align_to_schema(bronze(spark), build_schema("id", "response"))


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = add_missing_columns(
        silver(spark, make_silver_row(segmento=None)), {"segmento": "NA", "shop": "NA"}
    )
    assert collect_rows(df.select("segmento", "shop")) == [
        {"segmento": None, "shop": "NA"}
    ]
