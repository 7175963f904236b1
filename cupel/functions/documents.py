"""JSON parsing and serialization that follow the standard rather than Spark's lenient defaults."""

from pyspark.sql.types import StructType

from cupel.functions.expressions import Expr, literal

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"


def is_json_object(text: Expr) -> Expr:
    """Check whether the text is exactly one well-formed JSON object. Null input returns false.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    parsed as the first element of an array whose second element must be the text's own MD5 digest,
    which the input cannot forge.
    """
    wrapped = f"""concat('[', {text}, ',"', md5({text}), '"]')"""
    elements = f"from_json({wrapped}, 'array<string>', map({_STRICT_JSON_OPTIONS}))"
    return rf"coalesce({text} RLIKE r'\A\s*\{{' AND get({elements}, 1) = md5({text}), false)"


def serialize_json(value: Expr) -> Expr:
    """Serialize a struct to single-line JSON, including null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def _from_json(text: Expr, schema: StructType, mode: str) -> Expr:
    options = f"map({_STRICT_JSON_OPTIONS}, 'mode', '{mode}')"
    return f"from_json({text}, {literal(schema.simpleString())}, {options})"


def parse_json_permissive(text: Expr, schema: StructType) -> Expr:
    """Parse JSON into a struct. Fields that are missing or have the wrong type become null."""
    return _from_json(text, schema, "PERMISSIVE")


def parse_json_strict(text: Expr, schema: StructType) -> Expr:
    """Parse JSON into a struct, failing the query on malformed input or a type mismatch."""
    error_expr = (
        f"raise_error(concat('Malformed JSON document: ', coalesce({text}, 'null')))"
    )
    return _from_json(
        f"IF({is_json_object(text)}, {text}, {error_expr})", schema, "FAILFAST"
    )
