"""Build inverted index formats from postings, one row per (``object_type``, ``document_id``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    element_at,
    every,
    lit,
    sort_array,
    try_divide,
)

from clipdex.functions.formats import is_unsafe_id, is_unsafe_type
from clipdex.operators.joins import join_lookup
from clipdex.operators.ordering import (
    split_into_chunks,
    concat_ordered_parts,
    concat_sorted,
)

POSTING_KEYS = ("object_type", "document_id")
SCORE_SUMS = ("instances", "confidence_sum")

IDS_PER_CHUNK = 10_000


def build_posting_lists(
    postings: DataFrame,
    keys: Sequence[str] = ("object_type",),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return the ``document_count`` and sorted, comma-separated ``documents`` for each key.

    Document IDs must be unique within each key.
    """
    return concat_sorted(
        postings, keys, "document_id", ",", sums=sums
    ).withColumnsRenamed({"value_count": "document_count", "joined": "documents"})


def sort_postings(postings: DataFrame) -> DataFrame:
    """Sort by type and document, using range partitioning to spread skewed types across tasks."""
    return postings.repartitionByRange(*POSTING_KEYS).sortWithinPartitions(
        *POSTING_KEYS
    )


def chunk_sorted_postings(
    postings: DataFrame, sums: Sequence[str] = (), size: int = IDS_PER_CHUNK
) -> DataFrame:
    """Split each type's sorted posting list into chunks of at most ``size`` IDs.

    ``postings`` must be read from Parquet files holding the output of :func:`sort_postings`.
    Adjacent rows in these files are also adjacent in the index, so individual postings need no
    further shuffle.

    Returns ``object_type``, ``first_document`` (the sort key for a type's chunks),
    ``document_count``, ``documents`` and the chunk's total of each column in ``sums``.
    """
    chunk_no = call_function("div", col("_metadata.row_index"), lit(size))
    return (
        postings.groupBy("object_type", chunk_no.alias("_chunk"), "_metadata.file_name")
        .agg(
            sort_array(collect_list("document_id")).alias("_ids"),
            *(F.sum(column).alias(column) for column in sums),
        )
        .select(
            "object_type",
            col("_ids")[0].alias("first_document"),
            F.size("_ids").alias("document_count"),
            array_join("_ids", ",").alias("documents"),
            *sums,
        )
    )


def concat_chunks(chunks: DataFrame) -> DataFrame:
    """Merge :func:`chunk_sorted_postings` output into the :func:`build_posting_lists` format."""
    sum_columns = chunks.drop(
        "object_type", "first_document", "document_count", "documents"
    ).columns
    return chunks.groupBy("object_type").agg(
        F.sum("document_count").alias("document_count"),
        concat_ordered_parts(col("first_document"), col("documents"), ",").alias(
            "documents"
        ),
        *(F.sum(column).alias(column) for column in sum_columns),
    )


def build_posting_lists_with_stats(
    postings: DataFrame, keys: Sequence[str] = ("object_type",)
) -> DataFrame:
    """Build posting lists and apply :func:`finalize_stats`. Requires the ``SCORE_SUMS`` columns."""
    return finalize_stats(build_posting_lists(postings, keys, SCORE_SUMS))


def finalize_stats(posting_lists: DataFrame) -> DataFrame:
    """Replace the ``SCORE_SUMS`` columns with ``avg_confidence`` and ``total_instances``."""
    avg_confidence = try_divide("confidence_sum", "instances")
    stats = {"avg_confidence": avg_confidence, "total_instances": col("instances")}
    return posting_lists.withColumns(stats).drop(*SCORE_SUMS)


def build_chunked_lists(postings: DataFrame, size: int) -> DataFrame:
    """Build each type's sorted posting list as rows of at most ``size`` IDs."""
    return split_into_chunks(postings, ["object_type"], "document_id", size).select(
        "object_type",
        "chunk_no",
        F.size("chunk").alias("document_count"),
        element_at("chunk", 1).alias("first_document"),
        element_at("chunk", -1).alias("last_document"),
        array_join("chunk", ",").alias("documents"),
    )


def preview(index: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows of an index, ordered by type."""
    return index.orderBy("object_type").limit(limit)


def preview_posting_lists(postings: DataFrame, max_types: int = 20) -> DataFrame:
    """Run :func:`build_chunked_lists` on the first types only, without building the full index."""
    first_types = preview(postings.select("object_type").distinct(), max_types)
    return build_chunked_lists(
        join_lookup(postings, first_types, ["object_type"], "semi"), IDS_PER_CHUNK
    )


def find_unsafe_postings(postings: DataFrame) -> DataFrame:
    """Return distinct postings that a text index could corrupt, flagging the unsafe fields."""
    return (
        postings.select(
            *POSTING_KEYS,
            is_unsafe_type(col("object_type")).alias("unsafe_type"),
            is_unsafe_id(col("document_id")).alias("unsafe_id"),
        )
        .filter(col("unsafe_type") | col("unsafe_id"))
        .distinct()
    )


def filter_safe_postings(postings: DataFrame) -> DataFrame:
    """Keep only postings that round-trip through the text index format."""
    return postings.filter(
        ~is_unsafe_type(col("object_type")) & ~is_unsafe_id(col("document_id"))
    )


def merge_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union and deduplicate postings, setting ``added_count`` to 1 for those only in ``new``."""
    return (
        old.select(*POSTING_KEYS, lit(False).alias("is_new"))
        .union(new.select(*POSTING_KEYS, lit(True)))
        .groupBy(*POSTING_KEYS)
        .agg(every("is_new").cast("int").alias("added_count"))
    )
