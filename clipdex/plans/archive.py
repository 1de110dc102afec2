"""Queries that describe and maintain the archive: ``index_lines`` and ``stats_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipdex.jobs import maintenance
from clipdex.operators import archive, stats_files
from clipdex.operators.archive import Archive
from clipdex.plans.lines import object_pairs
from clipdex.sources.tables import read_table
from clipdex.sources.workspace import new_temp_path


def load_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Load the archive of index files from the ``index_lines`` table."""
    return Archive.load(read_table(spark, data_dir, "index_lines"))


def load_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted posting list that searches use for each index file and type."""
    return archive.format_posting_lists(
        load_archive(spark, data_dir).lists.drop("first_line_id")
    )


def list_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the searchable types, sorted and numbered, with the files that contain each."""
    return archive.vocabulary(load_archive(spark, data_dir))


def index_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the types, documents and postings in each index file."""
    return archive.compute_file_totals(load_archive(spark, data_dir))


def archive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct types, documents and postings across all index files."""
    return archive.compute_archive_totals(load_archive(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all types by the number of documents that contain them."""
    return archive.compute_document_frequency(load_archive(spark, data_dir))


def forward_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward index that maps each document to its types."""
    return archive.build_forward_index(load_archive(spark, data_dir))


def index_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for out-of-order lines and lines skipped or overwritten on load."""
    return archive.audit_index_files(read_table(spark, data_dir, "index_lines"))


def merge_stats_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the statistics files of all builds into one row per type."""
    return stats_files.merge_stats(_load_stats(spark, data_dir))


def reconcile_stats_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between statistics and index files, e.g. after an interrupted build."""
    return stats_files.reconcile_stats(
        _load_stats(spark, data_dir), load_archive(spark, data_dir)
    )


def extend_index_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one index from all index files and the newly arrived JSON lines."""
    return maintenance.extend_archive(
        load_archive(spark, data_dir),
        object_pairs(spark, data_dir),
        output_dir or new_temp_path(spark, "extended"),
    )


def remove_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply document removal requests and write new content for each affected index file."""
    return maintenance.remove_documents(
        load_archive(spark, data_dir),
        read_table(spark, data_dir, "document_changes"),
        output_dir or new_temp_path(spark, "cleaned"),
    )


def resolve_renames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve rename chains and write the postings under the final document ids."""
    return maintenance.apply_renames(
        load_archive(spark, data_dir),
        read_table(spark, data_dir, "document_changes"),
        output_dir or new_temp_path(spark, "renamed"),
    )


def compressed_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive as a document dictionary and delta-encoded blocks; return the blocks."""
    blocks, _ = maintenance.export_packed(
        load_archive(spark, data_dir), output_dir or new_temp_path(spark, "packed")
    )
    return blocks


def _load_stats(spark: SparkSession, data_dir: str) -> Archive:
    return stats_files.load_stats(read_table(spark, data_dir, "stats_lines"))
