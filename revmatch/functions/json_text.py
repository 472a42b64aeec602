"""Strict JSON parsing built on `from_json`.

Spark's parser is lenient: it accepts single quotes and NaN, and ignores trailing content after the
first value. It also rejects a whole array if one element has the wrong type. These expressions
accept only standard JSON and isolate failures to individual elements and fields.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A quote followed by an opening brace, literal or escaped. Valid JSON has this only in a string.
_QUOTED_BRACE = r'"(\{|\\u007[bB])'
_VALUE_START = r'\A\s*[-0-9"\[{tfn]'
_PLAIN_DECIMAL = r"\A[+-]?\d+(\.\d+)?\z"


def if_json(text: Column) -> Column:
    """Return `text` if it is exactly one standard JSON value, else null."""

    def validate(candidate: Column) -> Column:
        # A failed parse throws an expensive exception, so pre-filter on the first character.
        has_json_prefix = candidate.rlike(_VALUE_START)
        return when(
            has_json_prefix, _parse_strict(candidate, "string", lambda _: candidate)
        )

    return _evaluate_once(text, validate)


def array_elements(text: Column) -> Column:
    """Return a JSON array's elements as compact strings; null unless `text` is exactly one array.

    String elements are unquoted. To distinguish them from objects, strings that start with a brace
    get a leading space, which requires a second parse for the few inputs that contain them.
    """

    def parse_array(source: Column) -> Column:
        return _parse_strict(source, "array<string>", lambda elements: elements)

    def select_element(original: Column, padded: Column) -> Column:
        return when(is_object(padded), original).otherwise(padded)

    elements = parse_array(text)
    padded_elements = parse_array(regexp_replace(text, _QUOTED_BRACE, '" $1'))
    disambiguated = zip_with(elements, padded_elements, select_element)
    may_have_quoted_brace = text.contains('"{') | text.contains('"\\u007')
    return when(may_have_quoted_brace, disambiguated).otherwise(elements)


def is_object(json: Column) -> Column:
    """Check whether trimmed JSON text, or an `array_elements` element, is an object; never null."""
    return coalesce(json.startswith("{"), lit(False))


def parse_json_object(json: Column, schema: StructType | str) -> Column:
    """Parse a JSON object into a struct with the given schema; return null for any other value."""
    return from_json(when(is_object(json), json), schema, _STRICT_JSON_OPTIONS)


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse the JSON once per field tested. It cannot push a filter below a generator.
    """
    return explode(array(value))


def string_value(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, else null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def number_value(value: Column) -> Column:
    """Return a variant as a double if it is a JSON number, else null."""
    is_number = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    return _finite_or_null(when(is_number, value.try_cast("double")))


def amount_value(text: Column, as_number: Column) -> Column:
    """Return a field as a double if it is a JSON number or a string such as "19.99", else null.

    `text` is the field parsed as a string, which does not show whether it was quoted. That matters
    only for values like 1e5, so `as_number` (the field parsed as a double) is evaluated only then.
    """
    number = text.try_cast("double")
    is_unquoted = when(number.isNotNull(), number == as_number)
    return when(text.rlike(_PLAIN_DECIMAL) | is_unquoted, _finite_or_null(number))


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < float("inf"), number)


def _parse_strict(
    text: Column, value_type: str, func: Callable[[Column], Column]
) -> Column:
    """Parse `text` as `value_type` and apply `func`; return null if there is trailing content.

    The text is parsed as the first of two array elements. The second is a sentinel that the parser
    reaches only if nothing follows the value. The sentinel is the text's own hash, so the input
    cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(",["), sentinel, lit("]]"))

    def unwrap(parsed: Column) -> Column:
        has_sentinel = get(parsed, 1).cast("string") == concat(
            lit("["), sentinel, lit("]")
        )
        return when((size(parsed) == 2) & has_sentinel, func(get(parsed, 0)))

    return _evaluate_once(
        from_json(wrapped, f"array<{value_type}>", _STRICT_JSON_OPTIONS), unwrap
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]
