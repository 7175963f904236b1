"""Tests for PII detection. All addresses and numbers are synthetic or published example values."""

import re
from hashlib import sha256
from random import Random

from cupel.llm import queries
from cupel.llm.pii import BASE_RECOGNIZERS, detect_pii
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents

CARD = "4111 1111 1111 1111"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_pii_spans(spark, texts, **options) -> list[list[dict]]:
    docs = documents(spark, enumerate(texts)).coalesce(8)
    return [row["spans"] for row in collect_rows(detect_pii(docs, **options))]


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        *"a@.-+ (1\n😡",
        "a@b.c",
        "1.2",
        "255",
        "256",
        "007",
        "+49 30 ",
        "12345",
    ]
    fragments += [CARD, " order "]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000000000001.2.3.4",
    ]
    detected = detect_pii_spans(spark, texts, recognizers=BASE_RECOGNIZERS)
    assert [[tuple(span.values())[:3] for span in spans] for spans in detected] == [
        find_reference_spans(text) for text in texts
    ]


def test_extended_recognizers_validate_checksums_and_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": ["iban"],
        "to DE89370400440532013000.": ["iban"],
        "DE88370400440532013000": [],
        "529.982.247-25 or 52998224725": ["cpf", "cpf"],
        "529.982.247-26 or 11111111111": [],
        "Order 52998224725": [],
        "SSN: 078-05-1120": ["ssn"],
        "078-05-1120": [],
        "Call (212) 555-0123 now": ["local_phone"],
        "(212) 555-0123 is my TELÉFONO": ["local_phone"],
        "recall (212) 555-0123": [],
        "call" + " " * 50 + "(212) 555-0123": [],
    }
    detected_kinds = (
        [span["kind"] for span in spans] for spans in detect_pii_spans(spark, cases)
    )
    assert dict(zip(cases, detected_kinds)) == cases


def test_context_adjusts_score_without_dropping_base_span(spark):
    detected = detect_pii_spans(spark, [f"Visa {CARD}", CARD, f"{CARD} is the invoice"])
    assert [span["score"] for [span] in detected] == [1.0, 0.8, 0.5]


def test_long_runs_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 50_000 + "c",
    ]
    detected = detect_pii_spans(spark, [*texts, "é 1.2.3.4" * 20_000])
    assert list(map(len, detected)) == [0, 0, 0, 1, 20_000]
    assert (detected[-1][-1]["start"], detected[-1][-1]["end"]) == (179_993, 180_000)


def test_handles_edge_case_rows_without_python_udfs_or_shuffle(spark):
    docs = corpus.with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "spans", "hits", "whole", "s"
    )
    result_df = detect_pii(docs.coalesce(2))
    rows = collect_rows(result_df)
    assert [row["spans"] for row in rows] == [[]] * len(EDGE_CASE_ROWS)
    assert corpus.conflicting_columns_preserved(rows)
    assert not re.search("Python|Exchange", corpus.get_final_plan(result_df))
    assert detect_pii_spans(spark, []) == []


def test_realistic_documents(spark, medium_tables):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.personal_data(spark, medium_tables))
    }
    for doc in corpus.run_corpus_sql("FROM documents", medium_tables):
        spans, row = find_reference_spans(doc["text"]), rows_by_id.pop(doc["doc_id"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == sha256(serialized.encode()).hexdigest()
        assert row["spans"].startswith(serialized)
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == list(
            map(serialized.count, REFERENCE_RULES)
        )
    assert not rows_by_id
