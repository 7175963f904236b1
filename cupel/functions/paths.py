"""Extraction of app, load date and segment from raw file paths: `.../<app>/odate=<date>/<name>`."""

from cupel.functions.expressions import Expr
from cupel.schemas import SEGMENTS

_APP_AND_DATE_PATTERN = "(?:^|/)([^/]*)/odate=([^/]*)/"


def percent_decode(text: Expr) -> Expr:
    """Decode `%xx` escapes as UTF-8, preserving `+`. Undecodable input is returned unchanged."""
    escaped = f"replace({text}, '+', '%2B')"
    # The decoder replaces invalid UTF-8 with U+FFFD, so mask existing occurrences before checking for it.
    masked = rf"regexp_replace({escaped}, r'(?i)%EF%BF%BD|\uFFFD', '?')"
    is_decodable = (
        rf"contains({text}, '%') AND {text} NOT RLIKE r'%(?!\p{{XDigit}}{{2}})'"
        rf" AND try_url_decode({masked}) NOT RLIKE r'\uFFFD'"
    )
    return f"IF({is_decodable}, try_url_decode({escaped}), {text})"


def app_of_path(path: Expr) -> Expr:
    """Return the decoded parent directory name of the first date partition, or an empty string."""
    return percent_decode(f"regexp_extract({path}, '{_APP_AND_DATE_PATTERN}', 1)")


def odate_of_path(path: Expr) -> Expr:
    """Return the first `odate` partition value in the path, or an empty string if there is none."""
    return f"regexp_extract({path}, '{_APP_AND_DATE_PATTERN}', 2)"


def segment_of_app(app: Expr, otherwise: Expr = "NULL") -> Expr:
    """Extract the customer segment from an app name's suffix, e.g. `pf` from `my_app_pf`."""
    when_clauses = " ".join(
        f"WHEN endswith({app}, '_{segment}') THEN '{segment}'" for segment in SEGMENTS
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def has_segment(app: Expr) -> Expr:
    """Check whether the app name has a segment suffix. The daily load reads only these apps."""
    return (
        "("
        + " OR ".join(f"endswith({app}, '_{segment}')" for segment in SEGMENTS)
        + ")"
    )
