"""Readers for the indexes written by the batch builds and the posting stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from clipdex.jobs.build import STATS_SUFFIX, BuildError
from clipdex.operators.archive import Archive, format_posting_lists
from clipdex.operators.scripts import run_script
from clipdex.operators.stats_files import load_stats, reconcile_stats
from clipdex.sources.filesystem import qualify_path
from clipdex.sources.text_files import read_lines
from clipdex.streaming.indexing import PostingStream

# Readers for the output of build, build_table and PostingStream, respectively.
_READERS = {
    "text": lambda spark, path: open_index(spark, path).entries(),
    "table": lambda spark, path: spark.read.parquet(path),
    "watched": lambda spark, path: PostingStream(spark, path).postings.read(),
}
INDEX_FORMATS = tuple(_READERS)


def open_postings(spark: SparkSession, path: str, index_format: str) -> DataFrame:
    """Read the postings of an index stored in one of the :data:`INDEX_FORMATS`."""
    return _READERS[index_format](spark, path).dropna(subset="document_id")


def run_session(
    spark: SparkSession, path: str, index_format: str, script: list[str]
) -> DataFrame:
    """Call :func:`run_script` on an index stored in one of the :data:`INDEX_FORMATS`."""
    return run_script(_READERS[index_format](spark, path), script)


def open_index(spark: SparkSession, path: str) -> Archive:
    """Load an index file, or all part files of an index folder, as one index named ``path``."""
    return Archive.load(_read_index_lines(spark, path, path))


def open_archive(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> Archive:
    """Load each file in a folder or glob as a separate index, named by the file's URI."""
    return Archive.load(read_lines(spark, path, "index_file", line_sep))


def read_index_with_stats(spark: SparkSession, path: str) -> DataFrame:
    """Join an index to its statistics by type. Raise ``BuildError`` if they do not reconcile."""
    path = qualify_path(spark, path)
    index = open_index(spark, path).stored()
    stats = load_stats(_read_index_lines(spark, path + STATS_SUFFIX, path)).stored()
    mismatch_count = reconcile_stats(stats, index).count()
    if mismatch_count:
        raise BuildError(
            f"{path} and its statistics disagree on {mismatch_count} types"
        )
    type_stats = stats.lists.select(
        "object_type",
        size("document_ids").cast("bigint").alias("stats_document_count"),
        "avg_confidence",
        "total_instances",
    )
    return (
        format_posting_lists(index.lists)
        .select("object_type", "documents")
        .join(type_stats, "object_type")
    )


def _read_index_lines(spark: SparkSession, path: str, index_name: str) -> DataFrame:
    return read_lines(spark, path).withColumn("index_file", lit(index_name))
