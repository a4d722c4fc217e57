"""Parsing and validation of change request JSON payloads and the string literals they contain."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_INTEGER_PATTERN = r"-?\d+"

# Required literal format for each type. Spark's casts alone would also accept padded strings,
# exponents, partial dates and words such as "yes".
_PATTERNS_BY_TYPE = {
    ShortType: _INTEGER_PATTERN,
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: _INTEGER_PATTERN + r"(\.\d+)?",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r"( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?",
    BooleanType: "(?i)true|false",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a field value that is an unquoted JSON number (group 2) and the text preceding it (group 1).
# Anchoring each match to the end of the previous one prevents it from starting inside a string.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INNER_OBJECT_PATTERN = r"\{(?:" + _STRING_PATTERN + r'|[^"{}])*+\}'
_NUMBER_PREFIX_PATTERN = (
    "(?:"
    + _STRING_PATTERN
    + "|"
    + _INNER_OBJECT_PATTERN
    + r'|[^"{:]++|:(?!\s*-?\d))*+:\s*'
)
_UNQUOTED_NUMBER_PATTERN = (
    r"(\G(?:\A\s*\{)?"
    + _NUMBER_PREFIX_PATTERN
    + r")(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
)


def parse_payload_literals(payload: Column) -> Column:
    """Parse a JSON object into a struct of keys (``names``) and values (``texts``), in reverse field order.

    Return null unless the payload is exactly one complete object. ``from_json`` ignores anything after
    the first value, so the payload is wrapped in an array that must end with a sentinel containing the
    payload's hash. Numbers are quoted first to prevent conversion to floating-point notation.
    """
    has_numbers = payload.rlike(r'"\s*:\s*-?\d')
    quoted = F.when(
        has_numbers, F.regexp_replace(payload, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    ).otherwise(payload)
    payload_hash = F.xxhash64(payload).cast("string")
    wrapped = F.concat(
        F.lit("["), quoted, F.lit(',{"seal":"'), payload_hash, F.lit('"}]')
    )

    def extract_fields(objects: Column) -> Column:
        payload_map = F.get(objects, 0)
        is_valid = (
            (F.size(objects) == 2)
            & payload_map.isNotNull()
            & (F.get(objects, 1)["seal"] == payload_hash)
        )
        keys = F.reverse(F.map_keys(payload_map))
        values = F.reverse(F.map_values(payload_map))
        return F.when(is_valid, F.struct(keys.alias("names"), values.alias("texts")))

    return F.transform(
        F.array(
            F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
        ),
        extract_fields,
    )[0]


def has_payload_key(literals: Column, key: Column | str) -> Column:
    """Check whether the payload contains ``key``, even if its value is null."""
    return F.array_contains(literals["names"], key)


def get_literal(literals: Column, key: Column | str) -> Column:
    """Return the raw value of the last occurrence of ``key`` in the payload, or null if it is null or missing."""
    return F.get(
        literals["texts"], F.array_position(literals["names"], key).cast("int") - 1
    )


def _is_well_formed(raw_value: Column, dtype: DataType) -> Column:
    return raw_value.rlike(rf"\A(?:{_PATTERNS_BY_TYPE[type(dtype)]})\z")


def parse_literal(raw_value: Column, dtype: DataType) -> Column:
    """Cast a string literal to ``dtype``, returning null if it is invalid for that type."""
    if isinstance(dtype, StringType):
        return raw_value
    return F.when(
        _is_well_formed(raw_value, dtype), raw_value.try_cast(dtype.simpleString())
    )


def get_literal_error(
    raw_value: Column, dtype: DataType, max_length: Column | int | None = None
) -> Column:
    """Return a literal's error code (TOO_LONG, OUT_OF_RANGE or BAD_FORMAT), or null if it is valid for its column."""
    if isinstance(dtype, StringType):
        return F.when(F.length(raw_value) > F.lit(max_length), "TOO_LONG")
    error_code = F.lit("BAD_FORMAT")
    if isinstance(dtype, NumericType):
        error_code = F.when(
            _is_well_formed(raw_value, dtype), "OUT_OF_RANGE"
        ).otherwise(error_code)
    return F.when(
        raw_value.isNotNull() & parse_literal(raw_value, dtype).isNull(), error_code
    )
