"""Load statistics CSV files, merge them across builds, and reconcile them against an index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    max_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from clipdex.functions.evaluation import pushdown_barrier
from clipdex.functions.formats import (
    STATS_COLUMNS,
    parse_csv_fields,
    parse_count,
    parse_mean,
    split_ids,
)
from clipdex.operators.archive import FILE_TYPE_KEYS, Archive
from clipdex.operators.joins import join_lookup


def load_stats(lines: DataFrame) -> Archive:
    """Parse (``line_id``, ``index_file``, ``raw_line``) rows using the four-column stats schema.

    Headers and truncated lines do not match the schema and are skipped. If a type repeats within a
    file, its last line is used. The posting lists also include ``avg_confidence`` and
    ``total_instances``.
    """
    fields = {
        name: get("fields", position) for position, name in enumerate(STATS_COLUMNS)
    }
    posting_lists = (
        lines.select(
            "index_file",
            "line_id",
            pushdown_barrier(parse_csv_fields(col("raw_line"))).alias("fields"),
        )
        .filter(size("fields") == len(STATS_COLUMNS))
        .select(
            "index_file",
            "line_id",
            fields["object_type"].alias("object_type"),
            fields["documents"].alias("documents"),
            parse_mean(fields["avg_confidence"]).alias("avg_confidence"),
            parse_count(fields["total_instances"]).alias("total_instances"),
        )
        .dropna(subset=["avg_confidence", "total_instances"])
        .groupBy(*FILE_TYPE_KEYS)
        .agg(
            F.min("line_id").alias("first_line_id"),
            max_by(struct(*STATS_COLUMNS[1:]), "line_id").alias("last"),
        )
        .select(
            *FILE_TYPE_KEYS,
            "first_line_id",
            array_distinct(split_ids(col("last.documents"))).alias("document_ids"),
            "last.avg_confidence",
            "last.total_instances",
        )
    )
    return Archive(lines.select("index_file").distinct(), posting_lists)


def merge_stats(stats: Archive) -> DataFrame:
    """Aggregate statistics per type across all files, weighting means by instance count."""
    entries = stats.lists.select(
        "*", posexplode_outer("document_ids").alias("place", "document_id")
    )
    # Count line-level metrics only on the first exploded row to avoid double counting.
    instances = when(coalesce("place", lit(0)) == 0, col("total_instances"))
    return entries.groupBy("object_type").agg(
        count(instances).alias("file_count"),
        count_distinct("document_id").alias("document_count"),
        F.sum(instances).alias("total_instances"),
        (F.sum(instances * col("avg_confidence")) / F.sum(instances)).alias(
            "avg_confidence"
        ),
    )


def reconcile_stats(stats: Archive, index: Archive) -> DataFrame:
    """Return the types that differ between a statistics file and its corresponding index file."""

    def select_ids(archive: Archive, name: str) -> DataFrame:
        return archive.lists.select(*FILE_TYPE_KEYS, col("document_ids").alias(name))

    def count_only_in(name: str, other: str) -> Column:
        ids = array_except(coalesce(name, array()), coalesce(other, array()))
        return size(ids).cast("bigint").alias(f"{name}_only_count")

    mismatch_type = (
        when(col("index").isNull(), "only_in_stats")
        .when(col("stats").isNull(), "only_in_index")
        .when(sort_array("stats") != sort_array("index"), "documents_differ")
    )
    index_with_stats = join_lookup(
        select_ids(index, "index"), stats.files, ["index_file"], "semi"
    )
    return (
        select_ids(stats, "stats")
        .join(index_with_stats, list(FILE_TYPE_KEYS), "full")
        .filter(mismatch_type.isNotNull())
        .select(
            *FILE_TYPE_KEYS,
            mismatch_type.alias("finding"),
            count_only_in("stats", "index"),
            count_only_in("index", "stats"),
        )
    )
