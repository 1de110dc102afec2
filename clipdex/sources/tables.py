"""Input table schemas and helpers for reading and writing Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "detection_lines": (
        "line_id bigint, feed string, file_name string, detector_run int,"
        " landed_at timestamp_ntz, raw_line string"
    ),
    "detections": (
        "detection_id bigint, feed string, document_id string, object_type string,"
        " confidence double, seen_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "detection_reviews": (
        "review_id bigint, detection_id bigint, is_correct boolean, reviewed_at timestamp_ntz"
    ),
    "index_lines": "line_id bigint, index_file string, raw_line string",
    "stats_lines": "line_id bigint, index_file string, raw_line string",
    "search_calls": (
        "call_id bigint, index_file string, called_at timestamp_ntz, want_stats boolean,"
        " search_type string, and_types array<string>, or_types array<string>"
    ),
    "prompt_lines": "prompt_id bigint, call_id bigint, typed_at timestamp_ntz, raw_line string",
    "saved_queries": (
        "query_id bigint, watch_id bigint, verb string, include_types array<string>,"
        " exclude_types array<string>, min_confidence double"
    ),
    "document_changes": (
        "change_id bigint, document_id string, change_kind string, new_document_id string,"
        " changed_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "clip_notes": "note_id bigint, document_id string, noted_at timestamp_ntz, body string",
    "word_queries": "query_id bigint, query_text string, excluded_text string",
    "documents": "doc_id bigint, text string",
}

# Unique key to repartition on, for tables whose rows cost far more to parse than to shuffle.
_REPARTITION_KEYS = {
    "detection_lines": "line_id",
    "stats_lines": "line_id",
    "clip_notes": "note_id",
    "documents": "doc_id",
}


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (file or folder) without repartitioning or sorting."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with :func:`scan_table`, and :func:`ensure_parallelism` if parsing is costly."""
    df = scan_table(spark, data_dir, name)
    if name not in _REPARTITION_KEYS:
        return df
    # Spark creates one split per core for a small table, but splits without a row group are empty.
    return ensure_parallelism(df, _REPARTITION_KEYS[name], splits_per_core=2)


def ensure_parallelism(df: DataFrame, key: str, splits_per_core: int = 1) -> DataFrame:
    """Repartition a scan with too few splits across all cores. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_splits = df.rdd.getNumPartitions() >= splits_per_core * num_cores
    return df if has_enough_splits else df.repartition(num_cores, key)


def cluster_by_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows so that a filter on the first column skips most of a Parquet file.

    Rebalancing splits a skewed key across several files and, unlike range partitioning,
    needs no sampling pass over the input.
    """
    return df.hint("rebalance", columns[0]).sortWithinPartitions(*columns)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
