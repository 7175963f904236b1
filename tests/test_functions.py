import json
import re
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException

from cupel.functions import documents, numbers, paths, times
from cupel.functions.expressions import literal
from cupel.functions.text import fold_ascii
from cupel.operators.transliterate import with_transliteration
from cupel.schemas import build_schema
from tests.rows import make_dataframe


def evaluate_expression(spark, expression: str, texts) -> list:
    df = make_dataframe(
        spark, build_schema("text"), *({"text": text} for text in texts)
    )
    # Coalesce forces evaluation in a task; otherwise the optimizer would evaluate the expression.
    return (
        df.coalesce(8)
        .selectExpr(f"{expression} AS value")
        .toArrow()["value"]
        .to_pylist()
    )


def assert_expression_results(spark, expression: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def folded_in_python(text: str) -> str:
    text = unicodedata.normalize("NFKD", text).upper()
    replacements = {
        "Æ": "AE",
        "Œ": "OE",
        "Ø": "O",
        "‘’": "'",
        "“”": '"',
        "–": "-",
        "—": "--",
    }
    for chars, replacement in replacements.items():
        text = re.sub(f"[{chars}]", replacement, text)
    return text.encode("ascii", "ignore").decode()


def test_fold_ascii_examples(spark):
    cases = {
        "Adorei a nova função!": "ADOREI A NOVA FUNCAO!",
        "func\u0327a\u0303o": "FUNCAO",
        " Straße “œuf” — 1º…\n": ' STRASSE "OEUF" -- 1O...\n',
        "экран 😡": " ",
        "": "",
        None: None,
    }
    assert_expression_results(spark, fold_ascii("text"), cases)


def test_fold_ascii_matches_reference_for_all_code_points_and_is_idempotent(spark):
    all_chars = "".join(
        chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF
    )
    texts = [
        all_chars[start : start + 5000] for start in range(0, len(all_chars), 5000)
    ]
    expected = list(map(folded_in_python, texts))
    assert evaluate_expression(spark, fold_ascii("text"), texts) == expected
    assert evaluate_expression(spark, fold_ascii("text"), expected) == expected


def test_transliteration_converts_characters_dropped_by_ascii_folding(spark):
    cases = {
        "Ótimo — 1º 😡": "OTIMO -- 1O ",
        "Очень хорошо": "OCHEN KHOROSHO",
        "καλημέρα": "KALEMERA",
        "Łódź": "LODZ",
        "画面がちらつく": "HUA MIAN GACHIRATSUKU",
        "한국": "HANGUG",
        "٣": "3",
        "": "",
        None: None,
    }
    df = make_dataframe(
        spark, build_schema("text"), *({"text": text} for text in cases)
    )
    assert dict(with_transliteration(df, "text", "latin").collect()) == cases


def test_try_parse_int(spark):
    valid_cases = {
        "5": 5,
        "5.0": 5,
        " 5 ": 5,
        "05": 5,
        "5.": 5,
        "+3": 3,
        "-2.6": -2,
        ".9": 0,
        "-.9": 0,
    }
    boundary_cases = {
        "2147483647.99999999999": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "0" * 40 + "7": 7,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "-",
        "NaN",
        "4,5",
        "1e2",
        "٥",
        "5\n",
        "\t5",
        "2147483648",
        "1.2.3",
    ]
    assert_expression_results(
        spark,
        numbers.try_parse_int("text"),
        valid_cases | boundary_cases | dict.fromkeys(invalid_inputs),
    )


def test_canonical_decimals_match_iff_values_are_equal(spark):
    fractions = ["", ".", ".0", ".5", ".50", ".05", ".00000000000000000001"]
    candidates = map(
        "".join, product(["", " +", "-"], ["", "0", "1", "01", "10", "100"], fractions)
    )
    texts = [text for text in candidates if re.search("[0-9]", text)]
    pairs = set(
        zip(
            map(Decimal, texts),
            evaluate_expression(spark, numbers.canonical_decimal("text"), texts),
        )
    )
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({text for _, text in pairs})
    )


def test_parse_iso_time_requires_well_formed_valid_timestamp(spark):
    cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59.5Z": datetime(2024, 2, 29, 23, 59, 59, 500_000),
    }
    out_of_range = ["2025-02-29T10:00:00", "2025-01-01T23:59:60", "0000-01-01T00:00:00"]
    wrong_format = [
        "2025-01-01 10:00:00",
        "2025-01-01T10:00:00.",
        "2025-01-01T10:00:00+01:00",
    ]
    assert_expression_results(
        spark,
        times.parse_iso_time("text"),
        cases | dict.fromkeys(out_of_range + wrong_format),
    )


def test_parse_load_date_requires_valid_eight_digit_date(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "20250230", "2025041", "202504011", "2025-4-1"]
    )
    assert_expression_results(
        spark,
        times.parse_load_date("text"),
        {"20240229": date(2024, 2, 29)} | invalid_cases,
    )


def test_percent_decode_applies_only_if_all_escapes_are_valid(spark):
    decoded = {
        "a%20b+c": "a b+c",
        "cr%c3%A9dito": "crédito",
        "%2541": "%41",
        "%EF%BF%BD": "\ufffd",
    }
    unchanged = {text: text for text in ["100%", "a%20%zz", "a%20%C3", "a%-0", "a+b"]}
    assert_expression_results(spark, paths.percent_decode("text"), decoded | unchanged)


def test_is_json_object_matches_strict_parser(spark):
    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    # Deliberately corrupt synthetic JSON with every single-character deletion and truncation.
    valid_json = r'{"a": [1, -2.5e3, {"b": null}], "é": "x\"\u00e9", "a": true}'
    texts = [valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))]
    texts += [valid_json[:i] for i in range(len(valid_json) + 1)]
    texts += [
        valid_json + suffix
        for suffix in (" \n", "}", "]", ",", ',"x"', ',"x"]', valid_json, "\x0b")
    ]
    texts += ['{"a": NaN}', '{"a": "line\nbreak"}', '{"a": 1,}', '{"a": 1 /* no */}']
    assert_expression_results(
        spark,
        documents.is_json_object("text"),
        {text: is_object(text) for text in texts},
    )


@pytest.mark.parametrize("line", ['{"a": "x"', '{"a": "x"} more', ""])
def test_parse_json_strict_raises_on_malformed_input(spark, line):
    with pytest.raises(PySparkException, match="Malformed"):
        evaluate_expression(
            spark, documents.parse_json_strict("text", build_schema("a")), [line]
        )


def test_literal_preserves_special_characters(spark):
    text = 'it\'s \\ "${spark.app.name}" \\u0041 %\n😡'
    assert evaluate_expression(spark, literal(text), [""]) == [text]
