"""Queries over ``detection_lines``, the JSON lines that detectors upload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, struct, when

from clipdex.jobs import maintenance, strict_feeds
from clipdex.operators import line_reports, postings, records, search
from clipdex.operators.tally import QUARANTINE_COLUMNS, SCORED_REJECTS, PostingCounts
from clipdex.sources.tables import cluster_by_columns, read_table, overwrite_table
from clipdex.sources.workspace import checkpoint, new_temp_path


def line_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every line, and quarantine the valid JSON that a build cannot use."""
    is_rejected = col("line_class").isin(*SCORED_REJECTS)
    rejected_col = when(is_rejected, struct(*QUARANTINE_COLUMNS)).alias("rejected")
    classified_lines = checkpoint(
        _read_scored_records(spark, data_dir).select(
            "line_id", "line_class", rejected_col
        )
    )
    rejected_lines = classified_lines.filter(is_rejected).select("rejected.*")
    overwrite_table(rejected_lines, output_dir or new_temp_path(spark, "quarantine"))
    return classified_lines.drop("rejected")


def record_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's document id, candidate key count and object count."""
    object_count = size("object_types").alias("object_count")
    return (
        _read_plain_records(spark, data_dir)
        .filter(col("document_id").isNotNull())
        .select("line_id", "document_id", "candidate_count", object_count)
    )


def object_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per typed object, with its line id and document id."""
    return records.extract_object_pairs(_read_plain_records(spark, data_dir), "line_id")


def scored_pairs(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.0
) -> DataFrame:
    """From valid lines, return one row per typed object that meets the confidence threshold."""
    return records.extract_scored_pairs(
        _read_scored_records(spark, data_dir), min_confidence, "line_id"
    )


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the plain build with line, type, object and document counts."""
    return PostingCounts.of(_lines(spark, data_dir)).report()


def type_distribution(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the most frequently detected types."""
    objects = object_pairs(spark, data_dir).withColumn("instances", lit(1))
    return line_reports.compute_type_distribution(objects, limit)


def index_preview(spark: SparkSession, data_dir: str, types: int = 20) -> DataFrame:
    """Preview the plain index's first types in full, at 10,000 ids per row, without writing it."""
    index = postings.preview_posting_lists(
        checkpoint(_read_distinct_postings(spark, data_dir)), types
    )
    return index.select("object_type", "chunk_no", "documents")


def build_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index each feed separately, with and without statistics, aborting on invalid records."""
    output_dir = output_dir or new_temp_path(spark, "feeds")
    return strict_feeds.build_feeds(_lines(spark, data_dir), output_dir)


def posting_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "object_postings",
) -> DataFrame:
    """Publish the index losslessly as a SQL table called ``name``."""
    posting_counts = PostingCounts.of(
        _lines(spark, data_dir), min_confidence=0.0
    ).postings()
    return maintenance.publish_table(
        posting_counts, name, output_dir or new_temp_path(spark, name)
    )


def search_stored_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    object_types: Sequence[str] = ("person", "vehicle"),
) -> DataFrame:
    """Write the postings clustered by type, then run an AND search with row group pruning."""
    clustered_postings = cluster_by_columns(
        _read_distinct_postings(spark, data_dir), postings.POSTING_KEYS
    )
    stored_postings = overwrite_table(
        clustered_postings, output_dir or new_temp_path(spark, "postings")
    )
    return search.search_and(stored_postings, object_types)


def chunked_index_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunk_size: int = 500,
) -> DataFrame:
    """Export the index in chunks, so line length is bounded even for frequent types."""
    return maintenance.export_chunks(
        _read_distinct_postings(spark, data_dir),
        output_dir or new_temp_path(spark, "chunks"),
        chunk_size,
    )


def unsafe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that may not round-trip through a tab- and comma-delimited index file."""
    return postings.find_unsafe_postings(object_pairs(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines that are dropped, missing a document id or duplicated, per feed and day."""
    return line_reports.compute_feed_health(_read_scored_records(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each type retains at confidence thresholds 0.0, 0.1, ... 1.0."""
    thresholds = [tenths / 10 for tenths in range(11)]
    sweep = line_reports.sweep_thresholds(
        _read_scored_records(spark, data_dir), thresholds
    )
    return sweep.withColumnRenamed("step", "tenths")


def index_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings added and removed by reprocessing clips with a newer detector."""
    return line_reports.diff_detector_runs(_read_plain_records(spark, data_dir))


def _read_scored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_lines(_lines(spark, data_dir))


def _read_plain_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_lines(_lines(spark, data_dir), scored=False)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detection_lines")


def _read_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.extract_object_pairs(_read_plain_records(spark, data_dir)).distinct()
