"""Helpers for parsing potentially malformed JSON. Invalid input yields null.

For a field declared as a string, `from_json` returns the text of any value, so `true` and `"true"`
are indistinguishable. VARIANT preserves the type but is several times more expensive to parse.
Callers therefore parse with primitive types first and reparse as VARIANT only when
`may_be_non_string` is true for a field.

Nearly all flat messages share one layout, which `parse_fixed_layout_object` handles as a fast path
without a JSON parser.
"""

import secrets
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickladder.functions.columns import evaluate_once

# Patterns for `parse_fixed_layout_object`: values in their usual format, with no escape sequences.
PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
PLAIN_NUMBER = r"(?:0|[1-9]\d{0,30}+)(?:\.\d{1,30}+)?+(?:[eE][+-]?\d{1,3}+)?+"
PLAIN_TIMESTAMP = r'"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+Z"'

_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flaw"}
_DATE_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6}+)?+)?+"
_ZONED_TIME = _DATE_TIME + r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_ZONELESS_TIME = _DATE_TIME + r"\z"
_DECIMAL_NUMERAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_NON_STRING_VALUE = r'\A(?:[\[{"]|(?:true|false|[-+.\dE]++)\z)'
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING_OR_NUMBER = rf'"({_STRING_BODY})"|(-?\d[-+.\deE]*+)'
# Infinity literals that Spark accepts but that are not valid in messages.
_NONSTANDARD_INFINITY = r"(?:[+-]INF|\+Infinity)"
_UNQUOTED_NONSTANDARD_INFINITY = (
    rf'\A(?:[^"+-]++|"{_STRING_BODY}"|(?!{_NONSTANDARD_INFINITY})[+-])*+[+-]'
)
# The key is random so that a payload cannot inject JSON that closes or reopens its envelope.
_SENTINEL = f"seal{secrets.token_hex(8)}"
# Years 1 to 9999 in epoch seconds. Epoch milliseconds sent by mistake fall outside this range.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_fixed_layout_object(
    text: Column, layout: Mapping[str, str], func: Callable[[dict[str, Column]], Column]
) -> Column:
    """Apply `func` to an object's values as strings; return null unless it matches `layout` exactly.

    `layout` maps each key, in order, to the regex for its value.
    """

    def extract_values(tokens: Column) -> Column:
        values, index = {}, 0
        for key, pattern in layout.items():
            # Splitting on quotes yields tokens for the key, the colon and, if quoted, the value.
            if pattern.startswith('"'):
                values[key], index = tokens[index + 3], index + 4
            else:
                values[key], index = (
                    F.btrim(tokens[index + 2], F.lit(":, }")),
                    index + 2,
                )
        return func(values)

    members = ", ?".join(f'"{key}": ?{pattern}' for key, pattern in layout.items())
    return F.when(
        text.rlike(rf"\A\{{{members}\}}\z"),
        evaluate_once(F.split(text, '"'), extract_values),
    )


def parse_strict_object(
    text: Column, fields_ddl: str, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to the parsed struct; return null unless `text` is exactly one JSON object.

    `from_json` ignores trailing content and treats malformed input as an empty object. Wrapping
    the input in an envelope detects both cases, since either corrupts the array or its trailing
    sentinel. `from_json` also reports a malformed string as a type mismatch, so input flagged in
    the corrupt record column (`flaw`) is reparsed to validate only its syntax.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )

    def parse(*field_defs: str) -> Column:
        schema = f"{_SENTINEL} array<struct<{', '.join([*field_defs, f'{_SENTINEL} boolean'])}>>, flaw string"
        return F.from_json(envelope, schema, _PARSER_OPTIONS)

    def unwrap(parsed: Column) -> Column:
        payload = F.get(parsed[_SENTINEL], 0)
        trailer = F.get(parsed[_SENTINEL], 1)
        is_well_formed = parsed["flaw"].isNull() | parse()["flaw"].isNull()
        has_invalid_inf = _may_contain_nonstandard_infinity(text) & text.rlike(
            _UNQUOTED_NONSTANDARD_INFINITY
        )
        return F.when(
            trailer[_SENTINEL]
            & payload.isNotNull()
            & is_well_formed
            & ~has_invalid_inf,
            func(payload),
        )

    return evaluate_once(parse(fields_ddl), unwrap)


def nullify_nonstandard_infinities(text: Column, keys: Sequence[str]) -> Column:
    """Replace "+Infinity", "+INF" and "-INF" values of the given `keys` with JSON null."""
    pattern = rf'("(?:{"|".join(keys)})"\s*+:\s*+)"{_NONSTANDARD_INFINITY}"'
    sanitized = F.regexp_replace(text, pattern, "$1null")
    return F.when(_may_contain_nonstandard_infinity(text), sanitized).otherwise(text)


def quote_numbers(text: Column) -> Column:
    """Quote every JSON number so that parsing preserves its original text."""
    return F.regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')


def get_json_field(text: Column, key: str, data_type: str = "variant") -> Column:
    """Extract the value of a top-level `key` from a JSON object."""
    return F.from_json(text, f"{key} {data_type}")[key]


def may_be_non_string(field: Column) -> Column:
    """Check whether a field parsed as a string looks like another JSON type."""
    return field.rlike(_NON_STRING_VALUE)


def as_string(field: Column, variant: Column) -> Column:
    """Return `field` if it was a JSON string, otherwise null."""
    return _text_if_json_type(field, variant, "STRING")


def as_timestamp_text(field: Column, variant: Column) -> Column:
    """Prepare `field` for `to_instant`, accepting numeric text only if it was a JSON integer."""
    return _text_if_json_type(field, variant, "BIGINT")


def to_instant(stamp: Column) -> Column:
    """Parse an ISO-8601 timestamp (UTC unless it has an offset) or integer epoch seconds."""
    seconds = stamp.try_cast("long")
    return (
        F.when(stamp.rlike(_ZONED_TIME), stamp.try_cast("timestamp"))
        .when(
            stamp.rlike(_ZONELESS_TIME),
            F.concat(stamp, F.lit("Z")).try_cast("timestamp"),
        )
        .when(seconds.between(*_EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds))
    )


def to_number(field: Column) -> Column:
    """Parse a JSON number or quoted decimal, with optional sign and exponent, as a double."""
    return F.when(field.rlike(_DECIMAL_NUMERAL), field.try_cast("double"))


def _may_contain_nonstandard_infinity(text: Column) -> Column:
    return text.contains("INF") | text.contains("+I")


def _text_if_json_type(field: Column, variant: Column, type_pattern: str) -> Column:
    is_expected_type = F.schema_of_variant(variant).rlike(rf"\A(?:{type_pattern})")
    validated = F.when(is_expected_type, variant.cast("string"))
    return F.when(may_be_non_string(field), validated).otherwise(field)
