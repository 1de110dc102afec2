"""Queries over ``detections``, the table with one row per detected object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipdex.functions.formats import STATS_COLUMNS
from clipdex.jobs.stored_index import StoredIndex
from clipdex.operators import (
    associations,
    detections,
    graph,
    ranking,
    similarity,
    spelling,
)
from clipdex.operators.postings import POSTING_KEYS, SCORE_SUMS, finalize_stats
from clipdex.sources.tables import read_table
from clipdex.sources.workspace import checkpoint, new_temp_path


def index_from_rows(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the index with statistics, built from rows instead of JSON lines."""
    postings = checkpoint(
        detections.scored_postings(_read_detections(spark, data_dir), min_confidence)
    )
    path = f"{output_dir or new_temp_path(spark, 'rows')}/index"
    return finalize_stats(StoredIndex.write(postings, path, SCORE_SUMS).lists()).select(
        *STATS_COLUMNS
    )


def threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits for each saved query at its own confidence threshold."""
    queries = read_table(spark, data_dir, "saved_queries")
    return detections.threshold_search(queries, _read_detections(spark, data_dir))


def ranked_search(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top hits for each saved query, ranked by TF-IDF."""
    queries = read_table(spark, data_dir, "saved_queries")
    return ranking.rank_documents(queries, _read_detections(spark, data_dir), limit)


def top_documents_per_type(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the highest-confidence example documents for each type."""
    return detections.get_top_examples(_read_detections(spark, data_dir), limit)


def and_search_in_time(
    spark: SparkSession,
    data_dir: str,
    object_type: str = "person",
    partner_type: str = "vehicle",
    within_seconds: int = 60,
) -> DataFrame:
    """Find detections of one type within a time window of another type in the same recording."""
    matches = detections.find_nearest_detections(
        _read_detections(spark, data_dir), object_type, partner_type, within_seconds
    )
    return matches.withColumnRenamed("partner_id", f"{partner_type}_detection_id")


def type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of types and the documents that an exact search misses."""
    return spelling.find_spelling_variants(_postings(spark, data_dir))


def type_cooccurrence(
    spark: SparkSession, data_dir: str, min_documents: int = 5
) -> DataFrame:
    """Find type pairs that co-occur in enough documents, with their association strength."""
    return associations.compute_cooccurrence(_postings(spark, data_dir), min_documents)


def type_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each type to a group of types connected by shared documents."""
    return associations.type_groups(_postings(spark, data_dir))


def frequent_type_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of types, as candidates for precomputed AND searches."""
    return associations.find_frequent_type_sets(_postings(spark, data_dir))


def similar_documents(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5, limit: int = 3
) -> DataFrame:
    """For each clip, find the clips in the same feed with the most similar sets of types."""
    postings = (
        detections.filter_indexable(_read_detections(spark, data_dir))
        .select("feed", *POSTING_KEYS)
        .distinct()
    )
    return similarity.similar_documents(postings, min_similarity, limit)


def related_documents_walk(
    spark: SparkSession, data_dir: str, start_type: str = "dumpster"
) -> DataFrame:
    """Score documents by personalized PageRank from a type, even where it was not detected."""
    return graph.personalized_pagerank(_postings(spark, data_dir), start_type)


def _read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detections")


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.get_distinct_postings(_read_detections(spark, data_dir))
