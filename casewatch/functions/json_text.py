"""Strict parsing of untrusted JSON with ``from_json``.

``from_json`` has three limitations. It stops after the first value, so trailing text goes
undetected; a field read as a string is identical for the array ``[]`` and the string ``"[]"``; and
a decimal read as a string is round-tripped through a double. These helpers work around all three
inside the JVM.

To detect trailing text, a sentinel field (``seal``) containing the input's hash is appended. The
parser finds it in the expected position only if the input is complete and has no trailing text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions.columns import bind_once

# Holds the raw input if it is malformed or doesn't match the schema.
CORRUPT_RECORD_FIELD = "broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}
_NUMBER_MARKER = "number-5b0e7c1d-9a42-4f6b-8d37-c2e1f0a94b68:"
# Captures the text before the next decimal, exponent or -0 outside a string, then that number.
_NEXT_DECIMAL_PATTERN = (
    r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0\b)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,\]}])"
)


def string_schema(field_names: Iterable[str]) -> str:
    """Build a DDL schema that reads each field as a string, regardless of its JSON type."""
    return ", ".join(f"`{name}` string" for name in field_names)


def parse(text: Column, schema: str) -> Column:
    """Parse JSON into a struct of the schema's fields plus ``CORRUPT_RECORD_FIELD``."""
    return F.from_json(
        text, f"{schema}, {CORRUPT_RECORD_FIELD} string", _STRICT_JSON_OPTIONS
    )


def parse_object(text: Column, schema: str) -> Column:
    """Parse ``text``, returning null unless it is one well-formed object matching the schema."""
    sentinel = _compute_sentinel(text)
    trimmed = F.when(text.endswith("}"), text).otherwise(
        F.rtrim(text, F.lit(" \t\r\n"))
    )
    # Slicing bytes is a plain copy, whereas slicing characters would scan the whole string.
    unclosed = F.substring(trimmed.cast("binary"), 1, F.octet_length(trimmed) - 1).cast(
        "string"
    )
    comma = F.when(text.contains('"'), ",").otherwise("")
    with_sentinel = F.concat(unclosed, comma, F.lit('"seal":"'), sentinel, F.lit('"}'))
    return bind_once(
        parse(F.when(trimmed.endswith("}"), with_sentinel), f"{schema}, seal string"),
        lambda fields: F.when(
            F.isnull(fields[CORRUPT_RECORD_FIELD]) & (fields["seal"] == sentinel),
            fields,
        ),
    )


def parse_object_lossless(
    text: Column, schema: str, needs_reparse: Callable[[Column], Column]
) -> Column:
    """Run ``parse_object``, reparsing with protected numbers if the result ``needs_reparse``.

    Protecting numbers is as expensive as parsing, and very few messages need it.
    """

    def parse_attempt(fields: Column, protect: Column) -> Column:
        source = F.when(protect, protect_numbers(text)).otherwise(text)
        parsed = bind_once(source, lambda json_col: parse_object(json_col, schema))
        return F.when(~protect | needs_reparse(fields), parsed).otherwise(fields)

    null_struct = F.lit(None).cast(
        f"struct<{schema}, seal string, {CORRUPT_RECORD_FIELD} string>"
    )
    return F.aggregate(F.expr("array(false, true)"), null_struct, parse_attempt)


def may_be_reformatted_number(value: Column) -> Column:
    """Check whether a field read as a string could be a number that the parser reformatted."""
    return value.contains(".") | value.contains("Infinity") | (value == "0")


def protect_numbers(text: Column) -> Column:
    """Wrap decimal numbers in marker-prefixed strings so parsing preserves their exact text."""
    return F.regexp_replace(text, _NEXT_DECIMAL_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def unprotect_numbers(protected: Column) -> Column:
    """Strip number markers from a value or JSON fragment, leaving the numbers as strings."""
    return F.replace(protected, F.lit(_NUMBER_MARKER))


def restore_numbers(protected: Column) -> Column:
    """Convert the protected numbers in a JSON fragment back to JSON numbers."""
    restored = F.regexp_replace(protected, f'"{_NUMBER_MARKER}([^"]*)"', "$1")
    return F.when(protected.contains(_NUMBER_MARKER), restored).otherwise(protected)


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value of any type."""
    return F.isnotnull(
        _parse_single_value(
            text, "string", lambda item: F.get_json_object(item, "$.seal")
        )
    )


def mark_bracket_strings(text: Column) -> Column:
    """Prepend a space to JSON strings that start with ``[`` or ``{``.

    After this, a field read as ``[...]`` or ``{...}`` is guaranteed to be an array or an object. A
    closing quote is never followed by an opening bracket, so the JSON structure is unchanged.
    """
    return F.regexp_replace(text, r'"(?=[\[{]|\\u00[57][bB])', '" ')


def parse_array_elements(array_text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields from each array element; non-object elements become null.

    The input must have been preprocessed with ``mark_bracket_strings``.
    """
    return F.transform(
        F.from_json(array_text, "array<string>"),
        lambda element: F.when(
            element.startswith("{"), F.from_json(element, string_schema(field_names))
        ),
    )


def parse_tagged_entries(text: Column) -> Column:
    """Return all top-level ``(key, value)`` pairs, or null unless ``text`` is a single object.

    Duplicate keys are kept. Every string, including keys, is tagged with a leading "s", so a
    value's first character identifies its type.
    """

    def parse_entries(tagged: Column) -> Column:
        parsed = _parse_single_value(
            tagged, "map<string, string>", lambda item: item["seal"]
        )
        return F.map_entries(F.get(parsed, 0))

    return bind_once(
        F.regexp_replace(text, _STRING_TOKEN_PATTERN, '"s$1'), parse_entries
    )


def untag_string(value: Column) -> Column:
    """Strip the tag from a string value; return null for any other JSON type."""
    return F.when(value.startswith("s"), F.substr(value, F.lit(2)))


def json_type(first_char: Column) -> Column:
    """Return the JSON type name of a tagged value, given its first character."""
    type_expr = F.when(F.isnull(first_char), "null")
    for char, type_name in _TYPE_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(first_char == char, type_name)
    return type_expr.otherwise("number")


def _compute_sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_single_value(
    text: Column, data_type: str, get_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` into a one-element array, or return null unless it has exactly one value."""
    sentinel = _compute_sentinel(text)
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )

    def unwrap(envelope: Column) -> Column:
        items = envelope["items"]
        sentinel_matches = (F.size(items) == 2) & (
            get_sentinel(F.get(items, 1)) == sentinel
        )
        return F.when(
            F.isnull(envelope[CORRUPT_RECORD_FIELD]) & sentinel_matches,
            F.slice(items, 1, 1),
        )

    return bind_once(parse(wrapped, f"items array<{data_type}>"), unwrap)
