"""Training and test labels derived from human reviews of individual detections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict as ``label`` for each ``detection_id`` that has one."""
    return (
        reviews.groupBy("detection_id").agg(_latest_verdict().alias("label")).dropna()
    )


def split_labels(reviews: DataFrame, cutoff_date: str) -> DataFrame:
    """Return the ``label`` of each ``detection_id``, plus training and test labels split by date.

    ``train_label`` is the latest verdict before ``cutoff_date``, if any. ``test_label`` is set
    only for detections with no review before that date.
    """
    is_before_cutoff = is_reviewed_before(cutoff_date)
    return reviews.groupBy("detection_id").agg(
        _latest_verdict().alias("label"),
        _latest_verdict(is_before_cutoff).alias("train_label"),
        when(~bool_or(is_before_cutoff), _latest_verdict()).alias("test_label"),
    )


def is_reviewed_before(date: str) -> Column:
    """Return whether ``reviewed_at`` is before the start of ``date``."""
    return col("reviewed_at") < lit(date).cast("timestamp_ntz")


def _latest_verdict(condition: Column | bool = True) -> Column:
    is_eligible = col("is_correct").isNotNull() & condition
    return max_by("is_correct", when(is_eligible, struct("reviewed_at", "review_id")))
