"""Calibrate detector confidence scores against human review labels."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    struct,
    transform,
    when,
)

from clipdex.learning.labels import get_latest_labels
from clipdex.operators.detections import deduplicate_detections, filter_valid_confidence
from clipdex.operators.joins import join_lookup
from clipdex.operators.ordering import add_running_totals
from clipdex.operators.postings import POSTING_KEYS
from clipdex.sources.workspace import checkpoint

# Sentinel group key for all detections. Types are never empty, so it cannot collide with one.
_ALL_TYPES = ""


def calibrate(
    detections: DataFrame, reviews: DataFrame, num_bands: int = 20
) -> DataFrame:
    """Estimate the ``probability`` that a detection is correct, per feed and confidence ``band``.

    Uses the max-min formula for isotonic regression: the value of band i is the maximum over
    start <= i of the minimum over end >= i of the precision of the bands from start to end.
    After aggregation, each feed has at most ``num_bands`` rows.
    """
    band = (
        least(floor(col("confidence") * num_bands), lit(num_bands - 1))
        .cast("int")
        .alias("band")
    )
    feed_window = Window.partitionBy("feed")
    counts = (
        _join_labels(detections, reviews, "feed", band)
        .groupBy("feed", "band")
        .agg(*_label_counts())
        .withColumns(
            {
                f"{name}_so_far": F.sum(name).over(feed_window.orderBy("band"))
                for name in ("labelled", "correct")
            }
        )
    )

    def compute_precision(start: Column, end: Column) -> Column:
        correct, labelled = (
            end[f"{name}_so_far"] - start[f"{name}_so_far"] + start[name]
            for name in ("correct", "labelled")
        )
        return correct / labelled

    starts = F.filter("all_bands", lambda other: other["band"] <= col("band"))
    ends = F.filter("all_bands", lambda other: other["band"] >= col("band"))
    min_precision_by_start = transform(
        starts,
        lambda start: array_min(
            transform(ends, lambda end: compute_precision(start, end))
        ),
    )
    return counts.withColumn(
        "all_bands", collect_list(struct("*")).over(feed_window)
    ).select(
        "feed",
        "band",
        "labelled",
        "correct",
        array_max(min_precision_by_start).alias("probability"),
    )


def learn_thresholds(
    detections: DataFrame,
    reviews: DataFrame,
    min_precision: Fraction = Fraction(9, 10),
    min_labelled: int = 20,
) -> DataFrame:
    """Find each type's lowest ``threshold`` that satisfies ``min_precision`` and ``min_labelled``.

    ``origin`` is ``type`` for a per-type threshold, ``overall`` when falling back to the threshold
    across all types, or ``default`` (threshold 0) when neither exists.
    """
    group_keys = explode(array("object_type", lit(_ALL_TYPES)))
    counts_by_confidence = (
        _join_labels(detections, reviews, "object_type", "confidence")
        .withColumn("object_type", group_keys)
        .groupBy("object_type", "confidence")
        .agg(*_label_counts())
    )
    labelled = col("running_labelled")
    correct = col("running_correct")
    thresholds = checkpoint(
        add_running_totals(
            counts_by_confidence,
            ["object_type"],
            [desc("confidence")],
            ["labelled", "correct"],
        )
        .filter(labelled >= min_labelled)
        .filter(
            correct * min_precision.denominator >= labelled * min_precision.numerator
        )
        .groupBy("object_type")
        .agg(F.min("confidence").alias("cut"))
    )
    overall_threshold = (
        thresholds.filter(col("object_type") == _ALL_TYPES).select("cut").scalar()
    )
    origin = (
        when(col("cut").isNotNull(), "type")
        .when(col("overall").isNotNull(), "overall")
        .otherwise("default")
    )
    return (
        filter_valid_confidence(detections)
        .select("object_type")
        .distinct()
        .join(thresholds, "object_type", "left")
        .withColumn("overall", overall_threshold)
        .select(
            "object_type",
            coalesce("cut", "overall", lit(0.0)).alias("threshold"),
            origin.alias("origin"),
        )
    )


def filter_postings_by_threshold(
    detections: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return the distinct postings with a detection at or above its type's threshold."""
    max_confidence = (
        filter_valid_confidence(detections)
        .groupBy(*POSTING_KEYS)
        .agg(F.max("confidence").alias("confidence"))
    )
    return (
        join_lookup(max_confidence, thresholds, ["object_type"])
        .filter(col("confidence") >= col("threshold"))
        .select(*POSTING_KEYS)
    )


def _join_labels(
    detections: DataFrame, reviews: DataFrame, *columns: Column | str
) -> DataFrame:
    return deduplicate_detections(filter_valid_confidence(detections), *columns).join(
        get_latest_labels(reviews), "detection_id"
    )


def _label_counts() -> tuple[Column, Column]:
    return count("*").alias("labelled"), count_if("label").alias("correct")
