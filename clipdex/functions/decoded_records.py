"""Fast-path parsing of JSON lines in a Python worker, one Arrow batch at a time.

Records use document ids and object numbers as keys. Spark parses those into maps, which it then
searches with interpreted lambdas; Python's decoder does the same work several times faster.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clipdex.functions.record_rules import (
    BAD_CONFIDENCE,
    BLANK,
    CATEGORY_COUNTERS,
    GOOD,
    MALFORMED,
    OBJECT_COUNTER,
    WRONG_SHAPE,
)

_PARSED_RECORD_SCHEMA = (
    "line_class string, candidates array<string>, object_types array<string>,"
    " confidences array<double>"
)

# Number of lines materialized as Python objects at once. Kept small so their memory is reused.
_LINES_PER_SLICE = 256


def decoded_reading(line: Column, scored: bool) -> Column:
    """Parse a stripped line into a record struct, or return null if it needs the strict parser.

    The strict parser is needed for invalid Unicode, nesting or integers beyond the decoder's
    limits, types that are floats, arrays or objects, and confidence strings that are not printable
    ASCII.
    """
    schema = StructType.fromDDL(_PARSED_RECORD_SCHEMA)
    arrow_type = to_arrow_type(schema)
    counter_keys = frozenset(CATEGORY_COUNTERS)

    # Nested functions are serialized with the UDF, so workers do not need the package installed.
    def parse_type(value: object) -> str | None:
        if not value:
            return None
        if not isinstance(value, int):
            raise ValueError("Spark has to spell this type")
        return str(value).lower()

    def parse_confidence(value: object) -> float | None:
        if type(value) is str and (
            "_" in value or not (value.isascii() and value.isprintable())
        ):
            raise ValueError("Python and Spark may read this confidence differently")
        try:
            return float(value)
        except (TypeError, ValueError):
            return None

    @arrow_udf(schema)
    def read_records(lines: pa.Array) -> pa.Array:
        scan = json.JSONDecoder().scan_once
        empty_dict = {}

        # A Python call costs as much as decoding a field, so the common case avoids helper calls.
        def parse_line(data: bytes | None) -> tuple | None:
            if not data:
                return BLANK, None, None, None
            try:
                text = data.decode()
                record, end = scan(text, 0)
                if end < len(text):
                    return MALFORMED, None, None, None
                meta_keys = record.get("meta", empty_dict).keys()
                objects = record.get("types", empty_dict).values()
                ids = [
                    k
                    for k in meta_keys
                    if k != OBJECT_COUNTER and k.lower() not in counter_keys
                ]
                types = [
                    (
                        name
                        if type(name := obj.get("type")) is str and name
                        else parse_type(name)
                    )
                    for obj in objects
                ]
                if "\\" in text:
                    # Encoding raises an error on unpaired surrogates.
                    "".join(filter(None, types + ids)).encode()
                if not scored:
                    return GOOD, ids, types, None
                confidences = [
                    (
                        c
                        if type(c := obj.get("confidence", 0.0)) is float
                        else parse_confidence(c)
                    )
                    for obj in objects
                ]
                return (
                    BAD_CONFIDENCE if None in confidences else GOOD,
                    ids,
                    types,
                    confidences,
                )
            except (json.JSONDecodeError, StopIteration):
                return MALFORMED, None, None, None
            except AttributeError:
                return WRONG_SHAPE, None, None, None
            except (ValueError, OverflowError, RecursionError):
                return None

        def parse_slice(start: int) -> pa.Array:
            line_slice = lines.slice(start, _LINES_PER_SLICE).to_numpy(
                zero_copy_only=False
            )
            return pa.array(
                [parse_line(data) for data in line_slice.tolist()], arrow_type
            )

        return pa.concat_arrays(
            [*map(parse_slice, range(0, len(lines) + 1, _LINES_PER_SLICE))]
        )

    return read_records(line.cast("binary"))
