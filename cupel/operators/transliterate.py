"""Transliterate text in any script to uppercase ASCII."""

import re
import unicodedata
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cupel.functions.text import fold_ascii, fold_character

# Common English romanizations of Cyrillic letters that ICU distinguishes only by diacritics.
_CYRILLIC_DIGRAPHS = {
    "Ж": "ZH",
    "Х": "KH",
    "Ц": "TS",
    "Ч": "CH",
    "Ш": "SH",
    "Щ": "SHCH",
    "Ю": "YU",
    "Я": "YA",
}

# Common ASCII equivalents of symbols that ICU leaves unchanged.
_SYMBOL_REPLACEMENTS = {
    "、": ",",
    "。": ".",
    "।": ".",
    "•": "*",
    "·": "*",
    "€": "EUR",
    "£": "GBP",
    "¥": "JPY",
}

# Private-use characters that mark a change to an adjacent letter: replacing the preceding vowel,
# or doubling the following consonant.
_REPLACE_VOWEL_MARKER = "\ue000"
_DOUBLE_CONSONANT_MARKER = "\ue001"
_VOWEL_REPLACING_NAMES = re.compile(
    r"VOWEL SIGN|SIGN VIRAMA|ANA LETTER SMALL [YW]?[AEIOU]$"
)

_CHARACTERS_PER_CALL = 1000


def with_transliteration(
    df: DataFrame, source_column: str, target_column: str
) -> DataFrame:
    """Add `target_column`: ASCII-folded `source_column`, transliterating what folding would drop.

    One job collects the distinct characters, whose number is bounded by Unicode. They are
    transliterated by the ICU library bundled with Spark, so ideographs get a Mandarin reading.
    Vowel signs and small kana merge with their base letter. Punctuation without an ASCII
    equivalent becomes a space, and emoji are removed.
    """
    non_ascii_df = df.selectExpr(
        rf"explode_outer(regexp_extract_all({source_column}, r'\P{{ASCII}}', 0))"
    )
    characters = (
        character for (character,) in non_ascii_df.distinct().collect() if character
    )
    replacements = _build_transliteration_map(
        df.sparkSession, sorted(filter(_needs_transliteration, characters))
    )
    markers = _REPLACE_VOWEL_MARKER + _DOUBLE_CONSONANT_MARKER
    ascii_expr = fold_ascii(source_column, replacements)
    if any(replacement[0] in markers for replacement in replacements.values()):
        doubled_expr = f"regexp_replace({ascii_expr}, '{_DOUBLE_CONSONANT_MARKER}([B-Z&&[^EIOU]])', '$1$1')"
        removal_pattern = f"(?<=SH|CH|J)I{_REPLACE_VOWEL_MARKER}Y|[AEIOU]{_REPLACE_VOWEL_MARKER}|[{markers}]"
        ascii_expr = f"regexp_replace({doubled_expr}, '{removal_pattern}', '')"
    return df.withColumn(target_column, expr(ascii_expr))


def _needs_transliteration(character: str) -> bool:
    is_text_character = unicodedata.category(character).startswith(
        ("L", "M", "N", "P", "Sc", "Sm")
    )
    return is_text_character and not fold_character(character)


def _build_transliteration_map(
    spark: SparkSession, characters: Sequence[str]
) -> dict[str, str]:
    transliterator_class = getattr(spark._jvm, "com.ibm.icu.text.Transliterator")
    transliterator = transliterator_class.getInstance("Any-Latin; Latin-ASCII")
    replacements = {}
    for chunk in batched(characters, _CHARACTERS_PER_CALL):
        latin = transliterator.transliterate("\n".join(chunk)).split("\n")
        replacements.update(zip(chunk, map(_transliterate_character, chunk, latin)))
    return {
        character: replacement
        for character, replacement in replacements.items()
        if replacement
    }


def _transliterate_character(character: str, latin: str) -> str:
    name = unicodedata.name(character, "")
    latin = latin.upper()
    if unicodedata.category(character)[0] in "PS":
        return _SYMBOL_REPLACEMENTS.get(
            character, latin if latin and latin.isascii() else " "
        )
    replacement = _CYRILLIC_DIGRAPHS.get(
        character.upper(), re.sub("[^A-Z0-9]", "", latin)
    )
    if name.endswith("ANA LETTER SMALL TU"):
        return _DOUBLE_CONSONANT_MARKER
    if _VOWEL_REPLACING_NAMES.search(name):
        return _REPLACE_VOWEL_MARKER + replacement
    return replacement + " " if replacement and name.startswith("CJK") else replacement
