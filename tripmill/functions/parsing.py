"""Strict parsers for string columns. Malformed input returns null instead of raising an error.

Strings are validated against a regex before casting, because Spark's casts are too permissive and
each failed cast incurs the cost of an exception inside the task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    try_to_timestamp,
    unix_micros,
    when,
    xxhash64,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_TRAILING_DIGITS_PATTERN = r"(?<![0-9])[0-9]++\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_TIME_WITHOUT_SECONDS_PATTERN = r"T\d\d:\d\d(?!:)"
_MAX_BIGINT = 2**63 - 1
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_number(text: Column) -> Column:
    """Parse ASCII digits as a bigint, allowing a sign, leading zeros and surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def finite_number(text: Column) -> Column:
    """Parse a double with optional sign and exponent. Return null for ``nan`` or on overflow."""
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def trailing_number(text: Column) -> Column:
    """Parse the trailing digits of ``text`` as a bigint. Return null if absent or on overflow."""
    return regexp_substr(text, lit(_TRAILING_DIGITS_PATTERN)).try_cast("bigint")


def parse_run_timestamp(run_id: Column) -> Column:
    """Parse the ISO 8601 timestamp after ``__`` in a run ID. Return null if there is none."""
    suffix = substring_index(run_id, "__", -1)
    timestamp = try_to_timestamp(
        regexp_replace(suffix, _TIME_WITHOUT_SECONDS_PATTERN, "$0:00")
    )
    return when(run_id.contains("__") & suffix.rlike(_ISO_TIMESTAMP_PATTERN), timestamp)


def run_sort_key(run_id: Column) -> Column:
    """Return a key that sorts run IDs in run order.

    IDs with a timestamp sort first, chronologically. The rest sort by their numeric suffix, and
    IDs with neither sort last. The ID itself is the tiebreaker, so distinct IDs never tie.
    """
    # Encode all cases in one bigint: shift timestamps below zero and map suffixes that overflow
    # to just under the maximum.
    sort_value = coalesce(
        unix_micros(parse_run_timestamp(run_id)) - _MAX_BIGINT // 2,
        trailing_number(run_id),
        when(run_id.rlike(_TRAILING_DIGITS_PATTERN), _MAX_BIGINT - 1).otherwise(
            _MAX_BIGINT
        ),
    )
    return struct(sort_value.alias("place"), run_id.alias("run_id"))


def extract_json_string(text: Column, field: str) -> Column:
    """Extract a top-level string ``field``. Return null unless ``text`` is a single JSON object.

    If a key is duplicated, its last value is used.
    """
    # The JSON parser stops after the first value. To detect trailing content, wrap the text in an
    # array followed by a sentinel: such content either invalidates the array or displaces the
    # sentinel. The sentinel is a hash of the text, so the input cannot spoof it.
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_end":'), sentinel.cast("string"), lit("}]")
    )

    def extract_field(items: Column) -> Column:
        is_valid = (size(items) == 2) & (get(items, 1)["_end"] == sentinel)
        value = get(items, 0)[field]
        return when(
            is_valid & (schema_of_variant(value) == "STRING"), value.cast("string")
        )

    parsed = from_json(
        wrapped, f"array<struct<`{field}`: variant, _end: long>>", _STRICT_JSON_OPTIONS
    )
    # Bind the result to a lambda variable so Spark parses the JSON once, not once per reference.
    return transform(array(parsed), extract_field)[0]


def last_path_segment(path: Column) -> Column:
    """Return the text after the last ``/`` (all of ``path`` if it has none), or null if empty."""
    return nullif(substring_index(path, "/", -1), lit(""))
