"""Column expressions for delta and varint encoding of ascending integer arrays.

Each gap is written in base 128, least significant digit first, with the high bit set on every byte
except the last. Bytes are stored as lowercase hex: the gaps of 5, 6, 306 encode to ``01ac02``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    conv,
    element_at,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    transform,
    when,
)

_DIGIT_BITS = 7
_BASE = 1 << _DIGIT_BITS
_VARINT_HEX_PATTERN = "(?:[89a-f].)*+[0-7]."


def encode_gaps(numbers: Column) -> Column:
    """Encode the gaps between consecutive elements of an ascending array as hex varints."""
    gaps = transform(
        F.slice(numbers, 2, size(numbers)), lambda number, i: number - numbers[i]
    )
    return lower(array_join(transform(gaps, _encode_gap), ""))


def decode_gaps(first_value: Column, gaps_hex: Column) -> Column:
    """Reconstruct an ascending array from its first value and hex-encoded gaps."""
    return aggregate(
        regexp_extract_all(gaps_hex, lit(_VARINT_HEX_PATTERN), 0),
        array(first_value).cast("array<bigint>"),
        lambda acc, gap: array_append(acc, element_at(acc, -1) + _decode_gap(gap)),
    )


def _encode_gap(gap: Column) -> Column:
    def encode_byte(shift: Column) -> Column:
        bits = call_function("shiftright", gap, shift)
        return lpad(
            F.hex(when(bits < _BASE, bits).otherwise(bits % _BASE + _BASE)), 2, "0"
        )

    shifts = sequence(lit(0), length(F.bin(gap)) - 1, lit(_DIGIT_BITS))
    varint_hex = array_join(transform(shifts, encode_byte), "")
    return when(gap < _BASE, encode_byte(lit(0))).otherwise(varint_hex)


def _decode_gap(gap_hex: Column) -> Column:
    return aggregate(
        reverse(regexp_extract_all(gap_hex, lit(".."), 0)),
        lit(0).cast("bigint"),
        lambda acc, byte: acc * _BASE + conv(byte, 16, 10).cast("bigint") % _BASE,
    )
