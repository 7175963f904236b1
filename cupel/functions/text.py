"""Uppercase ASCII folding and tokenization of review comments."""

import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache

from cupel.functions.expressions import Expr, bind, literal

# ASCII replacements for letters and punctuation that Unicode does not decompose.
_TRANSLITERATIONS = str.maketrans(
    {
        "Æ": "AE",
        "Œ": "OE",
        "Ø": "O",
        "‘": "'",
        "’": "'",
        "“": '"',
        "”": '"',
        "–": "-",
        "—": "--",
    }
)

# Nothing beyond Unicode's first two planes decomposes to ASCII.
_FOLDABLE_CODE_POINTS = range(0x20000)


def fold_character(character: str) -> str:
    """Fold a single character to uppercase ASCII using the same rules as `fold_ascii`."""
    normalized = (
        unicodedata.normalize("NFKD", character).upper().translate(_TRANSLITERATIONS)
    )
    return normalized.encode("ascii", "ignore").decode()


@cache
def _build_fold_tables() -> tuple[dict[str, str], dict[str, str]]:
    """Build the lookup tables for one-to-one and one-to-many character folding."""
    folds = ((char, fold_character(char)) for char in map(chr, _FOLDABLE_CODE_POINTS))
    replacements = {char: folded for char, folded in folds if folded not in ("", char)}
    return (
        {char: folded for char, folded in replacements.items() if len(folded) == 1},
        {char: folded for char, folded in replacements.items() if len(folded) > 1},
    )


def _translate(text: Expr, table: Mapping[str, str]) -> Expr:
    return f"translate({text}, {literal(''.join(table))}, {literal(''.join(table.values()))})"


def _lookup_by_index(values: Iterable[str], index: Expr) -> Expr:
    tab_separated = literal("\t".join(values))
    return rf"get(split({tab_separated}, r'\t'), {index})"


def _unicode_block_pattern(characters: Iterable[str]) -> str:
    """Build a compact regex class covering the 256-code-point blocks that contain the characters."""
    blocks = sorted({ord(character) >> 8 for character in characters})
    return (
        "[" + "".join(rf"\x{{{block:x}00}}-\x{{{block:x}ff}}" for block in blocks) + "]"
    )


def fold_ascii(text: Expr, transliterations: Mapping[str, str] | None = None) -> Expr:
    """Fold text to uppercase ASCII: `Ótima ação — 5º` becomes `OTIMA ACAO -- 5O`.

    Characters are decomposed (NFKD), uppercased and transliterated. Remaining non-ASCII characters,
    such as accents, emoji and other scripts, are dropped unless mapped in `transliterations`.
    Whitespace is not trimmed, and null input returns null.

    Each character is folded independently, so the rules are precomputed as lookup tables. Most
    comments need only the Latin-1 subset of those tables.
    """
    one_to_one, one_to_many = _build_fold_tables()
    latin1_table = {
        char: folded for char, folded in one_to_one.items() if char <= "\xff"
    }
    replacement = _lookup_by_index(
        one_to_many.values(), f"instr({literal(''.join(one_to_many))}, piece) - 1"
    )
    if transliterations:
        by_code_point = (
            transliterations.get(chr(code_point), "")
            for code_point in range(ord(max(transliterations)) + 1)
        )
        replacement = f"coalesce({replacement}, {_lookup_by_index(by_code_point, 'ascii(piece)')})"
    token_pattern = rf"r'\p{{ASCII}}+|{_unicode_block_pattern([*one_to_many, *(transliterations or ())])}'"
    tokens = (
        f"regexp_extract_all({_translate('latin', one_to_one)}, {token_pattern}, 0)"
    )
    ascii_tokens = (
        f"transform({tokens}, piece -> IF(ascii(piece) < 128, piece, {replacement}))"
    )
    folded = f"IF(octet_length(latin) = length(latin), latin, array_join({ascii_tokens}, ''))"
    return bind("latin", _translate(text, latin1_table), folded)


def is_blank(text: Expr) -> Expr:
    """Check whether the text is empty or contains only spaces, tabs and line breaks."""
    return rf"({text} RLIKE r'\A[ \t\r\n]*\z')"


def extract_terms(folded_text: Expr) -> Expr:
    """Extract the distinct words of four or more letters from ASCII-folded text."""
    return f"array_distinct(regexp_extract_all({folded_text}, '[A-Z]{{4,}}', 0))"


def text_bytes(*values: Expr) -> Expr:
    """Return the total UTF-8 byte length of strings or string arrays, ignoring nulls."""
    return f"CAST(octet_length(concat_ws('', {', '.join(values)})) AS BIGINT)"
