"""Helpers for processing wide rows by compact keys, so that text is shuffled at most once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    shiftright,
    struct,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)

from clipdex.sources.workspace import save_step

# The Bloom filter is a table of at most 2**20 rows of two longs, regardless of the key count.
_SLOT_BITS = 20
_BITS_PER_KEY = 3


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to tokenize: replace null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def digest_key(hex_digest: Column) -> Column:
    """Convert a hex digest to a non-nullable binary join key.

    With a nullable key, Spark pushes a null filter down to the scan and computes the hash twice.
    """
    return coalesce(unhex(hex_digest), lit(b""))


def row_key() -> Column:
    """Return a 128-bit digest of all columns as ``row_key``. Only identical rows share a key."""
    return digest_key(md5(to_json(struct("*")))).alias("row_key")


def stratum_key(column: str) -> Column:
    """Return a null-safe grouping key named ``stratum`` that sorts nulls last."""
    value = col(column)
    return struct(value.isNull().alias("is_null"), value.alias("value")).alias(
        "stratum"
    )


def attach_rows(plan: DataFrame, df: DataFrame) -> DataFrame:
    """Join the deduplicated rows of ``df`` to ``plan`` on ``row_key``, as a ``row`` struct."""
    return (
        df.select(row_key(), row_struct())
        .dropDuplicates(["row_key"])
        .join(plan, "row_key")
    )


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup`` and rows whose key cannot be.

    Only the first result needs a join. The Bloom filter has a fixed size: above roughly 20 million
    keys, false positives make it steadily less selective, but there are never false negatives.
    """
    key_hash = xxhash64(key)
    slot = pmod(key_hash, lit(2**_SLOT_BITS))
    bit_positions = (
        shiftright(key_hash, _SLOT_BITS + 6 * n).bitwiseAND(63)
        for n in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = save_step(
        lookup.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))
    )
    joined = df.join(broadcast(bloom_filter), slot == col("_slot"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return tuple(
        joined.filter(condition).select(df.columns)
        for condition in (may_match, ~may_match)
    )
