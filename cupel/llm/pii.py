"""PII detection using regex matching, checksum validation and context scoring.

Runs as a single projection of built-in functions, with no shuffle. The patterns avoid
backtracking, so matching is linear in text length and long runs can't overflow the stack.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cupel.functions.expressions import (
    Expr,
    bind,
    comma_separated,
    literal,
    quote_identifier,
    struct,
)

# Context window size on each side of a span, and the score adjustment for a keyword within it.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


class Recognizer(NamedTuple):
    """Detection rules for one kind of PII.

    Leftmost, non-overlapping matches of `pattern` that pass the `confirm` validator get the base
    `score`. Nearby `supporting` keywords raise it and `opposing` keywords lower it; both are regex
    alternations. Texts that don't contain the substring `needs` are skipped.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    opposing: str
    confirm: Callable[[Expr], Expr] = lambda match: "true"
    needs: str = ""


def _extract_digits(match: Expr) -> Expr:
    return f"regexp_replace({match}, '[^0-9]', '')"


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[Expr], Expr]:
    return (
        lambda match: f"length({_extract_digits(match)}) BETWEEN {min_digits} AND {max_digits}"
    )


def _digit_sum(digits: Expr, term: Expr) -> Expr:
    """Sum `term` over all digits. It can reference `digit` and its zero-based index, `place`."""
    values = f"CAST(split({digits}, '') AS array<int>)"
    return (
        f"aggregate(transform({values}, (digit, place) -> {term}), 0, (a, b) -> a + b)"
    )


def passes_luhn(match: Expr) -> Expr:
    """Check that the match has 13 to 19 digits and passes the Luhn checksum for payment cards."""
    luhn_term = "IF(place % 2 = 0, digit, digit * 2 - IF(digit > 4, 9, 0))"
    checksum = _digit_sum(f"reverse({_extract_digits(match)})", luhn_term)
    return f"IF({_digit_count_validator(13, 19)(match)}, {checksum} % 10 = 0, false)"


def passes_mod_97(match: Expr) -> Expr:
    """Check that the match has a valid IBAN length and mod-97 checksum."""
    rotated = "split(concat(substring(account, 5), left(account, 4)), '')"
    step = "IF(sign < 'A', rest * 10 + ascii(sign) - 48, rest * 100 + ascii(sign) - 55) % 97"
    remainder = f"aggregate({rotated}, 0, (rest, sign) -> {step})"
    is_valid = f"length(account) BETWEEN 15 AND 34 AND {remainder} = 1"
    return bind("account", f"replace({match}, ' ', '')", is_valid)


def passes_mod_11(match: Expr) -> Expr:
    """Validate the check digits of an 11-digit Brazilian CPF, rejecting all-identical digits."""
    checks = [
        f"{_digit_sum(f'left(cpf, {count})', f'digit * ({count + 1} - place)')} * 10 % 11 % 10"
        f" = int(substring(cpf, {count + 1}, 1))"
        for count in (9, 10)
    ]
    return bind(
        "cpf",
        _extract_digits(match),
        " AND ".join(["cpf <> repeat(left(cpf, 1), 11)", *checks]),
    )


def has_byte_parts(match: Expr) -> Expr:
    """Check that every dot-separated octet in the match is at most 255."""
    return f"forall(split({match}, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"


_PHONE_KEYWORDS = (
    "phone|tel|call|mobile|cell|fax|telefon|telefone|teléfono|téléphone|celular"
)
_REFERENCE_NUMBER_KEYWORDS = "order|invoice|serial|tracking|isbn|sku|pedido|protocolo"

# These base scores are high enough to meet the default threshold in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting="e-?mail|mail|contact|write|correo|courriel|kontakt",
        opposing="ssh|git|placeholder",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.8,
        supporting="ip|address|host|server|client|login",
        opposing="version|release|build|section",
        confirm=has_byte_parts,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        supporting="card|visa|mastercard|amex|credit|debit|karte|tarjeta|carte|cartão",
        opposing=_REFERENCE_NUMBER_KEYWORDS,
        confirm=passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.8,
        supporting=_PHONE_KEYWORDS,
        opposing=_REFERENCE_NUMBER_KEYWORDS,
        confirm=_digit_count_validator(9, 15),
        needs="+",
    ),
)

# Additional recognizers without a checksum need supporting context to meet the default threshold.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?!\w)",
        0.8,
        supporting="iban|account|bank|transfer|konto|cuenta|compte|conta",
        opposing=_REFERENCE_NUMBER_KEYWORDS,
        confirm=passes_mod_97,
    ),
    Recognizer(
        "cpf",
        r"[0-9](?<![\w+].)[0-9]{2}(?:[0-9]{8}|\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?!\w)",
        0.6,
        supporting="cpf|taxpayer|contribuinte|documento",
        opposing=_REFERENCE_NUMBER_KEYWORDS,
        confirm=passes_mod_11,
    ),
    Recognizer(
        "ssn",
        r"[0-8](?<![\w-].)[0-9]{2}(?<!000|666)-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        0.4,
        supporting="ssn|social security",
        opposing=_REFERENCE_NUMBER_KEYWORDS,
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w(+-].)(?<![0-9)] .)[0-9]{1,3}(?:\) ?|[ -])[0-9]{3,5}-[0-9]{4}(?![\w-])",
        0.3,
        supporting=_PHONE_KEYWORDS,
        opposing=_REFERENCE_NUMBER_KEYWORDS,
        needs="-",
    ),
)


def detect_pii(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `score` (0 to 1) of each PII match.

    Offsets are zero-based code point positions in the full text, and `end` is exclusive. Spans are
    listed in the order of `recognizers`, then by start; spans of different kinds may overlap.

    Null and empty texts yield an empty array. Rows are processed independently, so duplicate rows
    and null ids are preserved, and empty input yields empty output. Other columns pass through,
    but an existing `spans` column is replaced.
    """
    all_spans = f"concat({comma_separated(_find_spans(recognizer, 'whole') for recognizer in recognizers)})"
    spans = bind("whole", f"coalesce({quote_identifier(text)}, '')", all_spans)
    return docs_df.withColumn(
        "spans", expr(f"filter({spans}, s -> s.score >= {float(min_score)}D)")
    )


def _find_spans(recognizer: Recognizer, text: Expr) -> Expr:
    """Return validated spans, deriving offsets and context from the gaps between all matches."""
    pattern = literal(recognizer.pattern)
    matches = f"regexp_extract_all({text}, {pattern}, 0)"
    if recognizer.needs:
        matches = (
            f"IF(contains({text}, {literal(recognizer.needs)}), {matches}, array())"
        )
    span = struct(
        kind=literal(recognizer.kind),
        start="ends[i] - length(hit)",
        end="ends[i]",
        score=_score_match(recognizer, before="gaps[i]", after="gaps[i + 1]"),
    )
    validated = (
        f"transform(hits, (hit, i) -> IF({recognizer.confirm('hit')}, {span}, NULL))"
    )
    end_offsets = _prefix_sums(
        "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", "size(hits)"
    )
    nullable_spans = bind(
        "gaps", f"split({text}, {pattern})", bind("ends", end_offsets, validated)
    )
    spans = f"filter({nullable_spans}, span -> span IS NOT NULL)"
    return bind(
        "hits", matches, f"IF(size(hits) = 0, CAST(array() AS {_SPANS_TYPE}), {spans})"
    )


def _prefix_sums(values: Expr, count: Expr) -> Expr:
    """Compute prefix sums by recursive doubling, which avoids copying the array per element."""
    step = "transform(sums, (own, n) -> own + coalesce(get(sums, n - shiftleft(1, level)), 0))"
    return (
        f"aggregate(sequence(0, int(log2({count}))), {values}, (sums, level) -> {step})"
    )


def _score_match(recognizer: Recognizer, before: Expr, after: Expr) -> Expr:
    def context_contains(keywords: str) -> Expr:
        pattern = rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})"
        return f"int(context RLIKE {literal(pattern)})" if keywords else "0"

    context = (
        f"concat(right({before}, {CONTEXT_CHARS}), ' ', left({after}, {CONTEXT_CHARS}))"
    )
    evidence = f"{context_contains(recognizer.supporting)} - {context_contains(recognizer.opposing)}"
    score = f"{float(recognizer.score)}D + {CONTEXT_WEIGHT}D * ({evidence})"
    return bind("context", context, f"round(least(1D, greatest(0D, {score})), 4)")
