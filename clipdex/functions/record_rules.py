"""Column expressions that parse and classify a single JSON line.

A *parsed record* is a struct of the ``line_class``, the ``candidates`` for the document id, and the
parallel arrays ``object_types`` and ``confidences``. The fast path handles typical records in a
single parse. Ambiguous lines fall back to strict parsing, one nesting level at a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    forall,
    isnull,
    lit,
    lower,
    map_keys,
    map_values,
    octet_length,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from clipdex.functions import strict_json
from clipdex.functions.evaluation import let
from clipdex.functions.oversized_json import restore_key, shrink_to_parser_limits
from clipdex.functions.text import DECIMAL_PATTERN, WHITE_SPACE, strip

BLANK = "blank"
MALFORMED = "malformed"
WRONG_SHAPE = "wrong_shape"
BAD_CONFIDENCE = "bad_confidence"
GOOD = "good"

# Keys of ``meta`` that are counters rather than document ids. OBJECT_COUNTER is case-sensitive;
# CATEGORY_COUNTERS are case-insensitive.
OBJECT_COUNTER = "types"
CATEGORY_COUNTERS = ("other", "person", "vehicle")

# Spark's string form of JSON values that count as a missing type, and of the numbers it quotes.
_EMPTY_VALUES = ["", "false", "0", "0.0", "-0.0", "[]", "{}"]
_QUOTED_NUMBERS = ['"NaN"', '"Infinity"', '"-Infinity"']

_PADDING_PATTERN = f"[{WHITE_SPACE}]*+"
_NUMERIC_STRING_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?(?:{DECIMAL_PATTERN}|(?i:inf|infinity|nan)){_PADDING_PATTERN}\z"


def preparse_line(line: Column, scored: bool) -> Column:
    """Parse a line for :func:`parse_record_fast`.

    Store the result in its own column, since it is referenced many times.
    """
    object_fields = "type: string, confidence: string" if scored else "type: string"
    schema = f"meta map<string, string>, types map<string, struct<{object_fields}>>"
    return strict_json.parse_with_sentinel(line, StructType.fromDDL(schema))


def parse_record_fast(parsed: Column, line: Column, scored: bool) -> Column:
    """Return the parsed record if its values mean the same quoted or unquoted, otherwise null."""
    record, is_single_object = strict_json.extract_single_object(parsed, line)
    objects = coalesce(map_values(record["types"]), array())
    is_unambiguous = (
        is_single_object
        & ~strict_json.has_duplicate_keys(record["types"])
        & ~exists(objects["type"], _has_ambiguous_json_type)
    )
    confidences = _null_confidences()
    if scored:
        raw_confidences = objects["confidence"]
        is_unambiguous &= forall(raw_confidences, _is_absent_or_decimal)
        confidences = transform(raw_confidences.try_cast("array<double>"), zeroifnull)
    meta_keys = coalesce(map_keys(record["meta"]), array())
    return when(
        is_unambiguous,
        _parsed_record_struct(lit(GOOD), meta_keys, objects["type"], confidences),
    )


def parse_record_strict(line: Column, scored: bool) -> Column:
    """Parse and classify any stripped line, including those the fast path cannot handle."""

    def parse_marked(marked: Column, long_keys: Column) -> Column:
        record = strict_json.fields(marked, "meta", "types")
        return (
            when(marked.isNull(), _invalid_record(MALFORMED))
            .when(~strict_json.is_object(marked), _invalid_record(WRONG_SHAPE))
            .otherwise(
                let(record, lambda parsed: _extract_record(parsed, long_keys, scored))
            )
        )

    def mark_and_parse(shrunk_json: Column) -> Column:
        marked = strict_json.mark_strings(shrunk_json["text"])
        return let(marked, lambda text: parse_marked(text, shrunk_json["long_keys"]))

    return when(
        line != "", let(shrink_to_parser_limits(line), mark_and_parse)
    ).otherwise(_invalid_record(BLANK))


def _extract_record(record: Column, long_keys: Column, scored: bool) -> Column:
    meta, types = (
        coalesce(strict_json.get_field(record, name), lit("{}"))
        for name in ("meta", "types")
    )
    meta_keys = transform(
        map_keys(strict_json.entries(meta)),
        lambda key: restore_key(strict_json.unmark(key), long_keys),
    )

    def build_record(objects: Column) -> Column:
        object_types = transform(
            strict_json.get_field(objects, "type"), _parse_object_type
        )
        if not scored:
            return _parsed_record_struct(
                lit(GOOD), meta_keys, object_types, _null_confidences()
            )
        confidences = transform(
            strict_json.get_field(objects, "confidence"), _parse_confidence
        )
        line_class = when(exists(confidences, isnull), BAD_CONFIDENCE).otherwise(GOOD)
        return _parsed_record_struct(line_class, meta_keys, object_types, confidences)

    def parse_entries(entries: Column) -> Column:
        objects = transform(
            entries, lambda text: strict_json.fields(text, "type", "confidence")
        )
        has_valid_shape = forall(
            concat(array(meta, types), entries), strict_json.is_object
        )
        return when(has_valid_shape, let(objects, build_record)).otherwise(
            _invalid_record(WRONG_SHAPE)
        )

    return let(let(strict_json.entries(types), strict_json.last_values), parse_entries)


def _parsed_record_struct(
    line_class: Column, meta_keys: Column, object_types: Column, confidences: Column
) -> Column:
    return struct(
        line_class.alias("line_class"),
        F.filter(meta_keys, _is_document_key).alias("candidates"),
        object_types.alias("object_types"),
        confidences.alias("confidences"),
    )


def _invalid_record(line_class: str) -> Column:
    null_array = lit(None).cast("array<string>")
    return _parsed_record_struct(
        lit(line_class), null_array, null_array, _null_confidences()
    )


def _null_confidences() -> Column:
    return lit(None).cast("array<double>")


def _is_document_key(key: Column) -> Column:
    return (key != OBJECT_COUNTER) & ~lower(key).isin(*CATEGORY_COUNTERS)


def _has_ambiguous_json_type(object_type: Column) -> Column:
    """Check whether the value's meaning depends on its original JSON type.

    The string ``"0"`` is a valid object type and the number ``0`` is not, but both parse the same.
    """
    return object_type.isNotNull() & object_type.isin(_EMPTY_VALUES + _QUOTED_NUMBERS)


def _is_absent_or_decimal(confidence: Column) -> Column:
    return confidence.isNull() | confidence.rlike(rf"\A-?{DECIMAL_PATTERN}\z")


def _parse_object_type(marked: Column) -> Column:
    is_valid = when(strict_json.is_string(marked), octet_length(marked) > 1).otherwise(
        ~marked.isin(_EMPTY_VALUES)
    )
    return when(is_valid, strict_json.unmark(marked))


def _parse_confidence(marked: Column) -> Column:
    """Parse a marked confidence as a double: 0.0 if missing, null if invalid."""
    # Signed NaN is the only value that matches the pattern but fails Spark's cast.
    parsed_number = coalesce(strip(marked).try_cast("double"), lit(float("nan")))
    return (
        when(marked.isNull() | (marked == "false"), 0.0)
        .when(marked == "true", 1.0)
        .when(
            strict_json.is_string(marked),
            when(marked.rlike(_NUMERIC_STRING_PATTERN), parsed_number),
        )
        .otherwise(strict_json.unmark(marked).try_cast("double"))
    )
