"""Apply document removal and rename requests to an index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    max_by,
    size,
    struct,
    when,
)

from clipdex.operators.archive import FILE_TYPE_KEYS, Archive, format_posting_lists
from clipdex.operators.graph import resolve_chains
from clipdex.operators.joins import Lookup, join_lookup
from clipdex.operators.postings import POSTING_KEYS


def apply_removals(archive: Archive, changes: DataFrame) -> DataFrame:
    """Apply document removals and return all posting lists of the affected files.

    Returns ``index_file``, ``object_type``, ``removed_count`` and ``documents`` (null if empty).
    """
    archive = archive.stored()
    removals = (
        changes.filter(col("change_kind") == "remove").select("document_id").distinct()
    )
    removal_lookup = Lookup(
        join_lookup(archive.postings(), removals, ["document_id"], "semi")
        .groupBy(*FILE_TYPE_KEYS)
        .agg(collect_list("document_id").alias("struck"))
    )
    affected_lists = join_lookup(
        archive.lists,
        removal_lookup.rows.select("index_file").distinct(),
        ["index_file"],
        "semi",
    )
    removed_ids = coalesce("struck", array())
    updated_lists = removal_lookup.join_to(
        affected_lists, FILE_TYPE_KEYS, "left"
    ).select(
        *FILE_TYPE_KEYS,
        size(removed_ids).cast("bigint").alias("removed_count"),
        array_except("document_ids", removed_ids).alias("document_ids"),
    )
    return format_posting_lists(updated_lists).drop("document_count")


def resolve_renames(changes: DataFrame) -> DataFrame:
    """Resolve each document's ``final_id`` by following the latest renames transitively.

    ``hops`` is the number of renames followed. If a chain reaches a cycle, ``cyclic`` is true,
    ``hops`` is null and the document keeps its id.
    """
    latest_renames = (
        changes.filter(col("change_kind") == "rename")
        .filter(col("new_document_id") != col("document_id"))
        .groupBy("document_id")
        .agg(max_by("new_document_id", struct("changed_at", "change_id")))
    )
    is_resolved = col("has_ended")
    return resolve_chains(latest_renames).select(
        col("node").alias("document_id"),
        when(is_resolved, col("target")).otherwise(col("node")).alias("final_id"),
        when(is_resolved, col("hops").cast("int")).alias("hops"),
        (~is_resolved).alias("cyclic"),
    )


def renamed_postings(postings: DataFrame, renames: DataFrame) -> DataFrame:
    """Map postings to the final ids from :func:`resolve_renames` and deduplicate them."""
    return (
        join_lookup(
            postings, renames.select("document_id", "final_id"), ["document_id"], "left"
        )
        .withColumn("document_id", coalesce("final_id", "document_id"))
        .select(*POSTING_KEYS)
        .distinct()
    )
