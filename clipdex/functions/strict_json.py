"""Column expressions that make ``from_json`` strict and preserve the JSON types of values.

By default, ``from_json`` ignores text after the first value, cannot distinguish ``null`` from a
missing field, and parses both ``0`` and ``"0"`` into the same string. There are two workarounds.

:func:`parse_with_sentinel` is the fast path: a single parse, which :func:`extract_single_object`
accepts only if the text is exactly one object that matches the schema and has no nulls.

:func:`mark_strings` is the strict path. It rewrites any text so that parsing is lossless:

* every JSON string, including keys, gets one leading space, which no other value starts with;
* ``null`` becomes the empty string, which is invalid wherever null is, but is not a missing field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from clipdex.functions.evaluation import let

_STRING_MARKER = " "
_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_NO_LIMITS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "error",
    **_NO_LIMITS,
}


def parse_with_sentinel(text: Column, schema: DataType) -> Column:
    """Wrap the text in a ``values`` array that ends with a null sentinel, and parse it.

    If the text contains no nulls itself, the sentinel shows where its first value ended.
    """
    wrapped = concat(lit('{"values":['), text, lit(",null]}"))
    wrapper_schema = (
        StructType().add("values", ArrayType(schema)).add("error", StringType())
    )
    return from_json(wrapped, wrapper_schema, OPTIONS)


def extract_single_object(parsed: Column, text: Column) -> tuple[Column, Column]:
    """Return the first value from :func:`parse_with_sentinel` and a validity flag.

    The flag is true only if that value is guaranteed to span the entire text.
    """
    # The text could close the array and open another with the same key, possibly using escapes.
    may_reopen_array = text.contains("]") & (
        text.contains('"values"') | text.contains("\\")
    )
    is_ambiguous = (
        text.contains("null") | may_reopen_array | _has_nonstandard_infinity(text)
    )
    return get(parsed["values"], 0), _has_single_value(parsed) & ~is_ambiguous


def is_well_formed(text: Column) -> Column:
    """Check whether the first JSON value is valid. The parser skips it, so any depth works."""
    wrapped = concat(lit('{"skipped":'), text, lit("}"))
    parsed = from_json(wrapped, "error string", OPTIONS)
    return parsed["error"].isNull() & ~_has_nonstandard_infinity(text)


def mark_strings(text: Column) -> Column:
    """Replace JSON nulls with empty strings and prefix every string with the marker.

    Return null unless the text is exactly one JSON value. NaN and Infinity count as numbers.
    """
    without_nulls = regexp_replace(
        text, rf'"{_STRING_CONTENT_PATTERN}"|null(?!\s*:)', '"$1"'
    )
    # A space after a closing quote is harmless, so only escaped quotes have to be restored.
    with_markers = replace(without_nulls, lit('"'), lit('"' + _STRING_MARKER))

    def null_if_invalid(marked: Column) -> Column:
        is_single_value = let(
            parse_with_sentinel(marked, StringType()), _has_single_value
        )
        return when(is_single_value & ~_has_nonstandard_infinity(marked), marked)

    return let(
        replace(with_markers, lit('\\"' + _STRING_MARKER), lit('\\"')), null_if_invalid
    )


def fields(marked: Column, *names: str) -> Column:
    """Parse the named fields of a marked object as marked text. Access with :func:`get_field`."""
    schema = StructType(
        [StructField(_STRING_MARKER + name, StringType()) for name in names]
    )
    return from_json(marked, schema, OPTIONS)


def get_field(parsed: Column, name: str) -> Column:
    """Get a field from a struct parsed by :func:`fields`, or from each struct in an array."""
    return parsed.getField(_STRING_MARKER + name)


def entries(marked: Column) -> Column:
    """Parse a marked object into a map, preserving entry order and duplicate keys."""
    return from_json(marked, MapType(StringType(), StringType()), OPTIONS)


def is_string(value: Column) -> Column:
    """Check whether a marked value, read as text, was a JSON string."""
    return value.startswith(_STRING_MARKER)


def is_object(value: Column) -> Column:
    """Check whether a marked value, read as text, was a JSON object."""
    return value.startswith("{")


def unmark(value: Column) -> Column:
    """Return the content of a marked string or key, or the JSON text of any other value."""
    return (
        when(is_string(value), substr(value, lit(len(_STRING_MARKER) + 1)))
        # Spark renders the unquoted numbers NaN and Infinity with quotes.
        .when(value.startswith('"'), btrim(value, lit('"'))).otherwise(
            regexp_replace(
                value, f'"{_STRING_MARKER}?{_STRING_CONTENT_PATTERN}"', '"$1"'
            )
        )
    )


def has_duplicate_keys(parsed_map: Column) -> Column:
    """Check whether a parsed map has duplicate keys. Return false for a null map."""
    keys = map_keys(parsed_map)
    return (
        keys.isNotNull() & (size(keys) > 1) & (size(array_distinct(keys)) < size(keys))
    )


def last_values(parsed_map: Column) -> Column:
    """Return a parsed map's values in arbitrary order, keeping the last for each duplicate key."""
    keys = map_keys(parsed_map)
    sorted_entries = sort_array(
        transform(
            map_entries(parsed_map),
            lambda entry, index: struct(
                entry["key"].alias("key"),
                index.alias("place"),
                entry["value"].alias("value"),
            ),
        )
    )
    last_per_key = zip_with(
        sorted_entries,
        F.slice(sort_array(keys), 2, size(keys)),
        lambda entry, next_key: when(
            ~entry["key"].eqNullSafe(next_key), entry["value"]
        ),
    )
    return when(has_duplicate_keys(parsed_map), array_compact(last_per_key)).otherwise(
        map_values(parsed_map)
    )


def _has_single_value(parsed: Column) -> Column:
    values = parsed["values"]
    return parsed["error"].isNull() & (size(values) == 2) & get(values, 1).isNull()


def _has_nonstandard_infinity(text: Column) -> Column:
    """Check for the numeric literals +Infinity, +INF and -INF, which only Spark accepts."""
    without_strings = regexp_replace(text, f'"{_STRING_CONTENT_PATTERN}"', "")
    return text.contains("I") & without_strings.rlike(r"\+I|-INF")
