"""Queries that train models on ``detections``, ``detection_reviews`` and ``clip_notes``.

Queries that support evaluation on held-out data log their metrics and write them to ``report``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clipdex.learning import (
    calibration,
    correctness,
    missing_types,
    result_ranking,
    scenes,
)
from clipdex.learning.related_words import expand_queries, build_word_vectors
from clipdex.operators.detections import get_distinct_postings
from clipdex.operators.postings import POSTING_KEYS
from clipdex.sources.tables import read_table, overwrite_table
from clipdex.sources.workspace import checkpoint, new_temp_path

# Default train/test cutoff: reviews on or after this date are held out for testing.
HELD_OUT_FROM = "2025-03-22"

_log = logging.getLogger(__name__)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a detection is correct, per feed and confidence bin."""
    return calibration.calibrate(*_read_detections_and_reviews(spark, data_dir))


def learned_type_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a threshold per type that gives 90% precision, and the postings that meet it."""
    output_dir = output_dir or new_temp_path(spark, "learned-index")
    detections, reviews = _read_detections_and_reviews(spark, data_dir)
    learned_thresholds = calibration.learn_thresholds(detections, reviews)
    thresholds = overwrite_table(learned_thresholds, f"{output_dir}/thresholds")
    postings = calibration.filter_postings_by_threshold(
        detections, thresholds
    ).sortWithinPartitions(*POSTING_KEYS)
    document_counts = (
        overwrite_table(postings, f"{output_dir}/postings")
        .groupBy("object_type")
        .agg(F.count("*").alias("document_count"))
    )
    return thresholds.join(document_counts, "object_type", "left").fillna(
        {"document_count": 0}
    )


def detection_correctness_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Predict the probability that each detection is correct."""
    detections, reviews = _read_detections_and_reviews(spark, data_dir)
    predictions = correctness.score_detections(detections, reviews, held_out_from)
    _report(
        correctness.held_out_errors(predictions, reviews, held_out_from),
        output_dir,
        "correctness",
    )
    return predictions.select("detection_id", "probability")


def learned_result_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Rank each saved query's hits by the predicted probability that the clip is a true match."""
    predictions = result_ranking.score_postings(
        *_read_detections_and_reviews(spark, data_dir), held_out_from
    )
    _report(result_ranking.held_out_auc(predictions), output_dir, "ranking")
    return result_ranking.rank_hits(
        read_table(spark, data_dir, "saved_queries"), predictions
    )


def scene_clusters(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Cluster documents by scene, for browsing without a query."""
    postings = get_distinct_postings(read_table(spark, data_dir, "detections"))
    return scenes.cluster_scenes(postings, count)


def missing_type_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 5
) -> DataFrame:
    """Suggest missing types per document, training with its last detected type held out."""
    train_df, held_out_df = missing_types.hold_out_last_types(
        read_table(spark, data_dir, "detections")
    )
    suggestions = checkpoint(missing_types.suggest_types(train_df, limit))
    _report(
        missing_types.evaluate_recall(suggestions, held_out_df),
        output_dir,
        "missing-types",
    )
    return suggestions.filter(col("method") == missing_types.MODEL).drop("method")


def related_words(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Find the words most similar to each query word, using word vectors built from the notes."""
    vectors = build_word_vectors(read_table(spark, data_dir, "clip_notes"), "body")
    return expand_queries(read_table(spark, data_dir, "word_queries"), vectors, limit)


def _read_detections_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "detections"),
        read_table(spark, data_dir, "detection_reviews"),
    )


def _report(metrics: DataFrame, output_dir: str | None, model: str) -> None:
    """Write and log a model's evaluation metrics, which are small enough to collect."""
    path = f"{output_dir or new_temp_path(metrics.sparkSession, model)}/report"
    for row in overwrite_table(metrics, path).collect():
        _log.info("%s: %s", model, row.asDict())
