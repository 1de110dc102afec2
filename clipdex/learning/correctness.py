"""Predict the probability that a detection is correct from its confidence and context features.

False positives tend to be isolated in their clip, to have a type that is unusual for their feed,
and to occur at night. No feature is derived from reviews, so labels are used only to fit the model.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, hour, log, sin, zeroifnull

from clipdex.learning.labels import is_reviewed_before, get_latest_labels, split_labels
from clipdex.learning.logistic import fit_probability
from clipdex.operators.detections import deduplicate_detections, filter_valid_confidence
from clipdex.operators.joins import Lookup
from clipdex.operators.postings import POSTING_KEYS
from clipdex.sources.workspace import checkpoint

_FEED_POSTING_KEY = ("feed", *POSTING_KEYS)

# Grouping sets whose detection count and mean confidence are used as context features.
_CONTEXT_GROUPING_SETS = {
    "feed": ("feed",),
    "type": ("object_type",),
    "feed_type": ("feed", "object_type"),
    "posting": POSTING_KEYS,
}


def score_detections(
    detections: DataFrame, reviews: DataFrame, cutoff_date: str
) -> DataFrame:
    """Predict a ``probability`` for every detection with a valid confidence.

    The model is trained on reviews before ``cutoff_date``. The output keeps ``confidence`` for
    :func:`held_out_errors`.
    """
    deduplicated = checkpoint(
        deduplicate_detections(
            filter_valid_confidence(detections),
            *_FEED_POSTING_KEY,
            "confidence",
            "seen_at",
        )
    )
    context_stats = Lookup(_aggregate_context_stats(deduplicated))
    training_labels = get_latest_labels(reviews.filter(is_reviewed_before(cutoff_date)))
    training_data = context_stats.join_to(
        checkpoint(deduplicated.join(training_labels, "detection_id")),
        _FEED_POSTING_KEY,
    )
    probability = fit_probability(
        training_data, _feature_columns(), col("label"), col("confidence")
    )
    return checkpoint(
        context_stats.join_to(deduplicated, _FEED_POSTING_KEY).select(
            "detection_id", probability.alias("probability"), "confidence"
        )
    )


def held_out_errors(
    scored: DataFrame, reviews: DataFrame, cutoff_date: str
) -> DataFrame:
    """Return one row with the test-set mean squared error of the model and two baselines.

    The baselines are the raw confidence and the positive rate of reviews before ``cutoff_date``.
    """
    base_rate = reviews.filter(is_reviewed_before(cutoff_date)).agg(
        avg(col("is_correct").cast("double"))
    )
    label = col("test_label").cast("double")
    prediction_cols = {
        "model": "probability",
        "constant": "earlier_share",
        "confidence": "confidence",
    }
    test_data = scored.join(
        split_labels(reviews, cutoff_date).filter(label.isNotNull()), "detection_id"
    )
    return test_data.withColumn("earlier_share", base_rate.scalar()).agg(
        count(label).alias("test_detections"),
        *(
            avg((col(prediction_col) - label) ** 2).alias(f"{name}_error")
            for name, prediction_col in prediction_cols.items()
        ),
    )


def _aggregate_context_stats(detections: DataFrame) -> DataFrame:
    """Compute all grouping-set statistics per feed and posting, in one pass over the detections."""
    posting_totals = checkpoint(
        detections.groupBy(*_FEED_POSTING_KEY).agg(
            count("*").alias("instances"), F.sum("confidence").alias("confidence_sum")
        )
    )
    context_stats = posting_totals.select(*_FEED_POSTING_KEY)
    for name, keys in _CONTEXT_GROUPING_SETS.items():
        size = F.sum("instances")
        group_stats = posting_totals.groupBy(*keys).agg(
            size.alias(f"{name}_size"),
            (F.sum("confidence_sum") / size).alias(f"{name}_confidence"),
        )
        context_stats = Lookup(group_stats).join_to(
            context_stats, keys, keyed_like=posting_totals
        )
    return context_stats


def _feature_columns() -> list[Column]:
    confidence = col("confidence")
    is_singleton = (col("posting_size") == 1).cast("double")
    fraction_in_feed = col("feed_type_size") / col("type_size")
    hour_angle = hour("seen_at") * (math.tau / 24)
    return [
        confidence,
        confidence**2,
        is_singleton,
        is_singleton * log("type_size"),
        fraction_in_feed,
        zeroifnull(sin(hour_angle)),
        zeroifnull(cos(hour_angle)),
        *(log(f"{name}_size") for name in _CONTEXT_GROUPING_SETS),
        *(col(f"{name}_confidence") for name in _CONTEXT_GROUPING_SETS),
    ]
