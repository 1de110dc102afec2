"""Column expressions for trimming, tokenizing and normalizing text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
)

# Unicode's White_Space characters plus the separators U+001C to U+001F, in code point order.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# An unsigned decimal number with an optional exponent.
DECIMAL_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. SQL's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def split_on_white_space(text: Column | str) -> Column:
    """Split on runs of whitespace. Null or blank text yields an empty array."""
    return _extract_matches(text, f"[^{WHITE_SPACE}]+")


def tokenize_words(text: Column | str) -> Column:
    """Lowercase the text and return its alphanumeric tokens in order."""
    return _extract_matches(lower(text), r"[\p{L}\p{N}]+")


def normalize_spelling(text: Column | str) -> Column:
    """Strip surrounding whitespace, apply Unicode NFC normalization and lowercase the text.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct values.
    """

    @pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return lower(normalize_nfc(strip(text)))


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)
