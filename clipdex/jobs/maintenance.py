"""Jobs that derive a new stored index from existing ones, without modifying their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from clipdex.functions.formats import plain_spelling
from clipdex.jobs.stored_index import StoredIndex
from clipdex.operators.archive import Archive
from clipdex.operators.changes import renamed_postings, resolve_renames, apply_removals
from clipdex.operators.packing import build_document_dictionary, pack_postings
from clipdex.operators.postings import POSTING_KEYS, build_chunked_lists, merge_postings
from clipdex.sources.filesystem import qualify_path
from clipdex.sources.tables import cluster_by_columns, overwrite_table
from clipdex.sources.text_files import write_index, write_index_chunks
from clipdex.sources.workspace import checkpoint

POSTING_TABLE_SCHEMA = (
    "object_type string, document_id string, instances bigint, scored_instances bigint,"
    " confidence_sum double"
)


def publish_table(postings: DataFrame, table_name: str, path: str) -> DataFrame:
    """Save aggregated postings as the Parquet table ``table_name`` in the session catalog.

    This index format is lossless and has no limit on the length of a posting list.
    """
    clustered = cluster_by_columns(
        postings.to(StructType.fromDDL(POSTING_TABLE_SCHEMA)), POSTING_KEYS
    )
    clustered.write.saveAsTable(
        table_name, format="parquet", mode="overwrite", path=path
    )
    return postings.sparkSession.table(table_name)


def export_chunks(postings: DataFrame, path: str, chunk_size: int = 500) -> DataFrame:
    """Write distinct postings as text lines of bounded length, and return the chunks."""
    chunks = checkpoint(build_chunked_lists(postings, chunk_size))
    write_index_chunks(_normalize_document_lists(chunks), path)
    return chunks


def export_packed(archive: Archive, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the archive as the tables ``blocks`` and ``dictionary``, and return both."""
    postings = checkpoint(archive.postings().select(*POSTING_KEYS).distinct())
    dictionary = overwrite_table(
        build_document_dictionary(postings), f"{output_dir}/dictionary"
    )
    blocks = pack_postings(postings, dictionary).sortWithinPartitions(
        "object_type", "block_no"
    )
    return overwrite_table(blocks, f"{output_dir}/blocks"), dictionary


def extend_archive(archive: Archive, new_postings: DataFrame, path: str) -> DataFrame:
    """Merge the archive with the new postings and write the result as a single index.

    As in a build, the :class:`StoredIndex` is written before the text index. Returns ``old_count``,
    ``added_count`` and ``documents`` for each type. A type without documents keeps its line.
    """
    path = qualify_path(new_postings.sparkSession, path)
    merged = checkpoint(merge_postings(archive.entries(), new_postings))
    has_document = col("document_id").isNotNull()
    index = StoredIndex.write(merged.filter(has_document), path, ["added_count"])
    empty_types = (
        merged.filter(~has_document)
        .select("object_type")
        .join(index.chunks, "object_type", "anti")
    )

    def add_empty_types(posting_lists: DataFrame) -> DataFrame:
        return posting_lists.unionByName(empty_types, allowMissingColumns=True)

    write_index(add_empty_types(index.lists(plain_spelling)), path)
    old_count = (col("document_count") - col("added_count")).alias("old_count")
    posting_lists = index.lists().select(
        "object_type", old_count, "added_count", "documents"
    )
    return add_empty_types(posting_lists).fillna(
        {"old_count": 0, "added_count": 0, "documents": ""}
    )


def remove_documents(
    archive: Archive, changes: DataFrame, output_dir: str
) -> DataFrame:
    """Rewrite only the index files that contain a removed document, to one subfolder each.

    A file left with no documents is still written, empty, to overwrite its stale content.
    """
    posting_lists = checkpoint(apply_removals(archive, changes))
    empty_files = (
        posting_lists.groupBy("index_file")
        .agg(count("documents").alias("types_left"))
        .filter(col("types_left") == 0)
    )
    output = posting_lists.dropna(subset="documents").unionByName(
        empty_files, allowMissingColumns=True
    )
    write_index(
        _normalize_document_lists(output).hint("rebalance", "index_file"),
        output_dir,
        ["index_file"],
    )
    return posting_lists


def apply_renames(archive: Archive, changes: DataFrame, path: str) -> DataFrame:
    """Write all postings under their final ids. Return each rename with its affected type count."""
    postings = checkpoint(archive.postings().select(*POSTING_KEYS).distinct())
    renames = resolve_renames(changes)
    overwrite_table(
        renamed_postings(postings, renames).sortWithinPartitions(*POSTING_KEYS), path
    )
    type_counts = postings.groupBy("document_id").agg(count("*").alias("type_count"))
    return renames.join(type_counts, "document_id", "left").fillna({"type_count": 0})


def _normalize_document_lists(posting_lists: DataFrame) -> DataFrame:
    return posting_lists.withColumn("documents", plain_spelling(col("documents")))
