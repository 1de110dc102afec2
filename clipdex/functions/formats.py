"""Column expressions for formatting and parsing lines of index and statistics files.

An index line is ``type<TAB>id1,id2,...``. A statistics line is CSV with :data:`STATS_COLUMNS`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    when,
)

from clipdex.functions.text import DECIMAL_PATTERN, WHITE_SPACE, strip

STATS_COLUMNS = ("object_type", "documents", "avg_confidence", "total_instances")

_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_CSV_FIELD_PATTERN = rf'(?:{_QUOTED_STRING_PATTERN}|[^,"]++)*+'
_SAFE_VALUE_PATTERN = rf'\A(?![#{WHITE_SPACE}])[^"\\\x00-\x1f]+\z(?<![{WHITE_SPACE}])'
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_SENTINEL_FIELD = "\t-"


def split_ids(documents: Column) -> Column:
    """Split a comma-separated id list without trimming. An empty string yields an empty array."""
    return when(documents == "", array()).otherwise(split(documents, ","))


def is_unsafe_type(value: Column) -> Column:
    """Check whether a type might not round-trip through a text index."""
    return ~value.rlike(_SAFE_VALUE_PATTERN)


def is_unsafe_id(value: Column) -> Column:
    """Like :func:`is_unsafe_type` for document ids, where the comma delimiter is also unsafe."""
    return is_unsafe_type(value) | value.contains(",")


def plain_spelling(value: Column) -> Column:
    """Sanitize types or ids for an unquoted file by replacing tabs and line breaks with U+FFFD.

    The format has no escaping, so these characters would corrupt adjacent postings.
    """
    return regexp_replace(value, "[\t\r\n]", _REPLACEMENT_CHAR)


def quoted_spelling(value: Column) -> Column:
    """Like :func:`plain_spelling`, but also replace double quotes.

    Any double quote would make a CSV writer quote the entire list.
    """
    return regexp_replace(value, '[\t\r\n"]', _REPLACEMENT_CHAR)


def sanitize_first_field(object_type: Column) -> Column:
    """Sanitize a type for use at the start of a line, since lines are stripped on load.

    Leading whitespace becomes U+FFFD so that ' door' does not overwrite 'door'. A leading byte
    order mark is prefixed with a space, because readers drop one at the start of a file.
    """
    prefix = when(object_type.startswith("\N{BYTE ORDER MARK}"), " ").otherwise("")
    return concat(
        prefix, regexp_replace(object_type, rf"\A[{WHITE_SPACE}]", _REPLACEMENT_CHAR)
    )


def format_index_line(object_type: Column, *fields: Column) -> Column:
    """Format a type and additional fields as a tab-separated index line.

    The last field is an id list sanitized with :func:`plain_spelling`. Lines are stripped on load,
    so a list that is null or ends in whitespace is followed by a sentinel field that the loader
    ignores. A list containing only the empty id is written as a comma.
    """
    *middle_fields, documents = fields
    suffix = (
        when(documents == "", ",")
        .when(
            documents.isNull() | (strip(substring(documents, -1, 1)) == ""),
            _SENTINEL_FIELD,
        )
        .otherwise("")
    )
    prefix = concat_ws(
        "\t", sanitize_first_field(plain_spelling(object_type)), *middle_fields, lit("")
    )
    line = concat_ws("", prefix, documents, suffix)
    return when(object_type.isNotNull(), line).otherwise("").alias("line")


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, or return null if it has an unclosed quote.

    Enclosing double quotes are dropped, and inside them a backslash escapes the next character.
    ``from_csv`` is unsuitable because it accepts a line truncated inside a quoted field.
    """
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"(?s)\G({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(
        line.rlike(rf'(?s)\A(?:{_QUOTED_STRING_PATTERN}|[^"]++)*+\z'),
        transform(fields, _unquote),
    )


def parse_mean(field: Column) -> Column:
    """Parse a decimal number or Infinity, returning null for anything else."""
    is_valid = field.rlike(rf"\A(?:[+-]?{DECIMAL_PATTERN}|Infinity)\z")
    return when(is_valid, field.try_cast("double"))


def parse_count(field: Column) -> Column:
    """Parse a positive integer, returning null for anything else."""
    return when(field.rlike(r"\A0*[1-9][0-9]*\z"), field.try_cast("bigint"))


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    return (
        when(~field.startswith('"') | ~field.endswith('"'), field)
        .when(field.contains("\\"), regexp_replace(content, r"(?s)\\(.)", "$1"))
        .otherwise(content)
    )
