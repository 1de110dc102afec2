"""Column expressions for detector confidence scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnan


def meets_threshold(confidence: Column, threshold: Column | float) -> Column:
    """Check whether the confidence is at least the threshold.

    Spark orders NaN above every number, but here NaN in either operand fails the check.
    """
    return (confidence >= threshold) & ~isnan(confidence)


def to_index_precision(confidence: Column) -> Column:
    """Round to the index's 32-bit float precision, then cast back to double for summing."""
    return confidence.cast("float").cast("double")
