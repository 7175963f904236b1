"""Parsing of numeric strings. Invalid input returns null instead of failing, even in ANSI mode."""

from cupel.functions.expressions import Expr


def is_plain_decimal(text: Expr) -> Expr:
    """Match ASCII digits with an optional sign, decimal point and surrounding spaces."""
    return rf"({text} RLIKE r'\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z')"


def decimal_value(text: Expr) -> Expr:
    """Parse a plain decimal as a double. Exponents, commas and `NaN` return null."""
    return f"IF({is_plain_decimal(text)}, try_cast({text} AS DOUBLE), NULL)"


def canonical_decimal(text: Expr) -> Expr:
    """Normalize a plain decimal so equal values produce the same string, at any precision."""
    # Capture the minus sign (nonzero values only) and the integer and fractional parts without zero padding.
    pattern = r"\A(?:(-)(?=.*[1-9])|[+-]?)0*+([0-9]*+)\.?([0-9]*[1-9])?0*\z"
    normalized = f"regexp_replace(trim({text}), r'{pattern}', '$1$2.$3')"
    return f"IF({is_plain_decimal(text)}, {normalized}, NULL)"


def try_parse_int(text: Expr) -> Expr:
    """Truncate a plain decimal toward zero. Invalid input or 32-bit overflow returns null."""
    integer_part = f"substring_index(trim({text}), '.', 1)"
    value = f"IF({integer_part} IN ('', '+', '-'), 0, try_cast({integer_part} AS INT))"
    return f"IF({is_plain_decimal(text)}, {value}, NULL)"


def parse_star_rating(rating_text: Expr) -> Expr:
    """Parse a rating as a double, returning null unless it is a plain decimal from 1 to 5."""
    value = f"try_cast({rating_text} AS DOUBLE)"
    return f"IF({is_plain_decimal(rating_text)} AND {value} >= 1 AND {value} <= 5, {value}, NULL)"
