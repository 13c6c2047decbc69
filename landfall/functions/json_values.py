"""Strict JSON parsing: values with the wrong type or format become null instead of being coerced."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    from_json,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substring,
    to_json,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from landfall.functions.clock import from_epoch_millis

VARIANT_MAP_TYPE = "map<string,variant>"

_DIGITS = r"\A[0-9]+\z"
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
_NUMBER_MARKER = "number-5f0c9a7e41d3:"
_ISO_TIMESTAMP = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)Z?\z"
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` into a variant, or return null unless it is exactly one JSON value."""
    return when(is_valid_json(text), try_parse_json(text))


def is_valid_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value; never null.

    Spark's parser ignores trailing content after the first value. To detect it, wrap the text in an array
    with its own hash as a sentinel, which parses as the second element only if there is no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    parsed_array = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return try_variant_get(parsed_array, "$[1]", "string").eqNullSafe(sentinel)


def json_to_variant_map(text: Column) -> Column:
    """Parse a JSON object into a map of variants, or return null for any other input.

    Unlike the elements of an exploded variant, these values don't each carry the whole document's key
    dictionary, so flattening a large document takes linear time.
    """
    return from_json(when(is_valid_json(text), text), VARIANT_MAP_TYPE)


def json_to_string_map(text: Column) -> Column:
    """Parse a JSON object into a map of JSON strings, preserving numeric literals exactly.

    Variants round high-precision numbers and overflow on very large ones, so numbers are temporarily
    encoded as tagged strings during parsing.
    """
    tagged_json = regexp_replace(
        when(is_valid_json(text), text), _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"'
    )
    return transform_values(
        from_json(tagged_json, VARIANT_MAP_TYPE),
        lambda _, value: regexp_replace(
            to_json(value), f'"{_NUMBER_MARKER}([^"]*)"', "$1"
        ),
    )


def get_variant_field(value: Column | str, name: str) -> Column:
    """Return the field ``name`` (case-sensitive) of a variant object, or null if it is missing."""
    return try_variant_get(value, f"$.{name}", "variant")


def get_json_type(compact_json: Column) -> Column:
    """Return 'object', 'array', 'string', 'boolean', 'null' or 'number' for JSON with no leading whitespace."""
    type_lookup = create_map(
        *[lit(part) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for part in pair]
    )
    return coalesce(
        try_element_at(type_lookup, substring(compact_json, 1, 1)), lit("number")
    )


def as_json(value: Column) -> Column:
    """Serialize a variant to JSON, mapping JSON null to SQL null."""
    return nullif(to_json(value), lit("null"))


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer or digit string to bigint; return null on overflow or for any other value."""
    is_integer = schema_of_variant(value) == "BIGINT"
    return when(is_integer | as_string(value).rlike(_DIGITS), value.try_cast("bigint"))


def as_timestamp(value: Column) -> Column:
    """Parse epoch milliseconds or an ISO 8601 string (fractional seconds and 'Z' optional) as a UTC timestamp."""
    iso_timestamp = regexp_extract(as_string(value), _ISO_TIMESTAMP, 1).try_cast(
        "timestamp_ntz"
    )
    return coalesce(from_epoch_millis(as_integer(value)), iso_timestamp)
