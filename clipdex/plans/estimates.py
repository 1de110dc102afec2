"""Approximate queries based on compact summaries such as sketches and Bloom filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipdex.operators import routing, sketches
from clipdex.operators.detections import get_distinct_postings
from clipdex.plans.archive import load_archive
from clipdex.sources.tables import read_table, overwrite_table
from clipdex.sources.workspace import new_temp_path


def approx_document_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per type and day, then estimate each type's document frequency from them."""
    daily_sketches = sketches.build_daily_document_sketches(
        read_table(spark, data_dir, "detections")
    )
    return sketches.estimate_documents(
        overwrite_table(daily_sketches, output_dir or new_temp_path(spark, "daily"))
    )


def approx_hit_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per archived type, then estimate each saved query's hit count from them."""
    type_sketches = sketches.build_type_sketches(
        load_archive(spark, data_dir).postings()
    )
    stored_sketches = overwrite_table(
        type_sketches, output_dir or new_temp_path(spark, "type-sketches")
    )
    return sketches.estimate_hits(
        read_table(spark, data_dir, "saved_queries"), stored_sketches
    )


def approx_file_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter per index file, then find candidate files for each saved query term."""
    bloom_filters = routing.build_bloom_filters(load_archive(spark, data_dir))
    stored_filters = overwrite_table(
        bloom_filters, output_dir or new_temp_path(spark, "file-filters")
    )
    return routing.route_terms(
        routing.get_query_terms(read_table(spark, data_dir, "saved_queries")),
        stored_filters,
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles for each type, to help choose thresholds."""
    return sketches.estimate_confidence_quantiles(
        read_table(spark, data_dir, "detections")
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find frequent words whose posting lists would dominate a word index of ``documents``."""
    return sketches.find_frequent_words(
        read_table(spark, data_dir, "documents"), "text", min_share
    )


def approx_related_types(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.3
) -> DataFrame:
    """Find pairs of types with similar posting lists, for query expansion."""
    postings = get_distinct_postings(read_table(spark, data_dir, "detections"))
    return sketches.find_related_types(postings, min_similarity)
