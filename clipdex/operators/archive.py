"""Parse tab-separated index files into an archive and compute statistics on it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    every,
    explode,
    explode_outer,
    get,
    grouping,
    lit,
    max_by,
    posexplode_outer,
    size,
    sort_array,
    split,
    when,
)

from clipdex.functions.evaluation import pushdown_barrier
from clipdex.functions.formats import split_ids
from clipdex.functions.text import strip
from clipdex.operators.joins import join_lookup
from clipdex.operators.ordering import concat_sorted, add_row_numbers
from clipdex.sources.workspace import checkpoint

FILE_TYPE_KEYS = ("index_file", "object_type")


@dataclass(frozen=True)
class Archive:
    """Parsed index files, which form a single index when unioned by object type.

    ``files`` lists every ``index_file``, including those with no valid lines. ``lists`` has one
    posting list per file and type, with its ``first_line_id`` and distinct ``document_ids``. Each
    array comes from a single line, so it is never larger than an input row.
    """

    files: DataFrame
    lists: DataFrame

    @classmethod
    def load(cls, lines: DataFrame) -> Archive:
        """Build an archive from (``line_id``, ``index_file``, ``raw_line``) rows.

        A line must have two fields after stripping whitespace; extra fields are ignored. Quotes
        are treated literally. If a file repeats a type, only its last line is kept.
        """
        posting_lists = (
            _split_lines(lines)
            .filter(col("object_type").isNotNull())
            .groupBy(*FILE_TYPE_KEYS)
            .agg(
                F.min("line_id").alias("first_line_id"),
                array_distinct(split_ids(max_by("documents", "line_id"))).alias(
                    "document_ids"
                ),
            )
        )
        return cls(lines.select("index_file").distinct(), posting_lists)

    def stored(self) -> Archive:
        """Return the archive with its posting lists checkpointed for repeated reads."""
        return Archive(self.files, checkpoint(self.lists))

    def entries(self) -> DataFrame:
        """Return one row per file, type and document, with a null document for empty lists."""
        return self.lists.select(
            *FILE_TYPE_KEYS,
            "first_line_id",
            explode_outer("document_ids").alias("document_id"),
        )

    def postings(self) -> DataFrame:
        """Return one row per file, type and document. Postings may repeat across files."""
        return (
            self.entries().filter(col("document_id").isNotNull()).drop("first_line_id")
        )


def format_posting_lists(df: DataFrame) -> DataFrame:
    """Replace ``document_ids`` with ``document_count`` and sorted ``documents`` (null if empty)."""
    count = size("document_ids").cast("bigint")
    documents = when(count > 0, array_join(sort_array("document_ids"), ","))
    return df.withColumns({"document_count": count, "documents": documents}).drop(
        "document_ids"
    )


def vocabulary(archive: Archive) -> DataFrame:
    """Return each type with its alphabetical rank ``place``, ``type_count`` and ``file_count``."""
    types = archive.lists.groupBy("object_type").agg(F.count("*").alias("file_count"))
    return add_row_numbers(types, [], ["object_type"]).select(
        "object_type", "place", col("group_size").alias("type_count"), "file_count"
    )


def compute_file_totals(archive: Archive) -> DataFrame:
    """Count the types, distinct documents and postings in each file."""
    entries = archive.lists.select(
        "index_file", posexplode_outer("document_ids").alias("place", "document_id")
    ).withColumn("starts_list", coalesce("place", lit(0)) == 0)
    return (
        entries.unionByName(archive.files, allowMissingColumns=True)
        .groupBy("index_file")
        .agg(
            count_if("starts_list").alias("total_object_types"),
            count_distinct("document_id").alias("total_documents"),
            F.count("place").alias("total_postings"),
        )
    )


def compute_archive_totals(archive: Archive) -> DataFrame:
    """Return one row with the distinct type, document and posting counts across all files."""
    entries = archive.entries().select("object_type", "document_id").distinct()
    return entries.agg(
        count_distinct("object_type").alias("total_object_types"),
        count_distinct("document_id").alias("total_documents"),
        F.count("document_id").alias("total_postings"),
    )


def compute_document_frequency(archive: Archive) -> DataFrame:
    """Rank types by distinct document count, breaking ties by first appearance in the input."""
    entries = archive.stored().entries()
    counts = entries.groupBy("object_type").agg(
        count_distinct("document_id").alias("document_count"),
        F.min("first_line_id").alias("first_line_id"),
    )
    total = entries.agg(count_distinct("document_id")).scalar()
    return add_row_numbers(
        counts, [], [desc("document_count"), "first_line_id"]
    ).select("object_type", "document_count", "place", total.alias("total_documents"))


def build_forward_index(archive: Archive) -> DataFrame:
    """Return each document with its sorted, tab-separated types and its file count."""
    types_and_files = (
        archive.postings()
        .groupingSets(
            [["document_id", "object_type"], ["document_id", "index_file"]],
            "document_id",
            *FILE_TYPE_KEYS,
        )
        .agg(grouping("object_type").alias("file_count"))
    )
    index = concat_sorted(
        types_and_files, ["document_id"], "object_type", "\t", sums=["file_count"]
    )
    return index.withColumnsRenamed(
        {"value_count": "type_count", "joined": "object_types"}
    )


def audit_index_files(lines: DataFrame) -> DataFrame:
    """Count each file's skipped and overwritten data, and lines with unsorted or duplicate ids."""
    parsed = _split_lines(lines).withColumn("ids", split_ids(col("documents")))
    is_unordered = col("ids") != sort_array(array_distinct("ids"))
    type_stats = checkpoint(
        parsed.groupBy(*FILE_TYPE_KEYS).agg(
            F.count("*").alias("lines"),
            count_if("is_blank").alias("blank"),
            count_if(is_unordered).alias("unordered"),
            F.max("line_id").alias("last_line_id"),
        )
    )
    is_valid = col("object_type").isNotNull()
    duplicate_types = type_stats.filter(is_valid & (col("lines") > 1))
    duplicate_type_postings = (
        join_lookup(
            parsed,
            duplicate_types.select(*FILE_TYPE_KEYS, "last_line_id"),
            FILE_TYPE_KEYS,
        )
        .withColumn("document_id", explode("ids"))
        .groupBy(*FILE_TYPE_KEYS, "document_id")
        .agg(every(col("line_id") < col("last_line_id")).alias("is_lost"))
    )
    line_count = col("lines")
    return (
        type_stats.unionByName(duplicate_type_postings, allowMissingColumns=True)
        .groupBy("index_file")
        .agg(
            F.sum("lines").alias("total_lines"),
            F.sum("blank").alias("blank_lines"),
            F.sum(when(is_valid, 0).otherwise(line_count - col("blank"))).alias(
                "skipped_lines"
            ),
            F.sum(when(is_valid, line_count - 1).otherwise(0)).alias("replaced_lines"),
            F.sum("unordered").alias("unordered_lines"),
            count_if("is_lost").alias("lost_postings"),
        )
    )


def _split_lines(lines: DataFrame) -> DataFrame:
    """Flag blank lines and parse ``object_type`` and ``documents`` where both fields exist."""
    fields = col("fields")
    split_expr = pushdown_barrier(split(strip("raw_line"), "\t", 3))
    return lines.select("index_file", "line_id", split_expr.alias("fields")).select(
        "index_file",
        "line_id",
        (fields.isNull() | (fields[0] == "")).alias("is_blank"),
        when(size(fields) > 1, fields[0]).alias("object_type"),
        get(fields, 1).alias("documents"),
    )
