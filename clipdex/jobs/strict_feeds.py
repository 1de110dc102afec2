"""Strict builds of many feeds at once, where an invalid line aborts only its own feed's build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from clipdex.functions.formats import plain_spelling, quoted_spelling
from clipdex.operators.joins import join_lookup
from clipdex.operators.postings import build_posting_lists_with_stats
from clipdex.operators.tally import PLAIN_REJECTS, SCORED_REJECTS, PostingCounts
from clipdex.sources.tables import overwrite_table
from clipdex.sources.text_files import write_index, write_stats
from clipdex.sources.workspace import checkpoint

_BUILD_KEY = ("build_mode", "feed")


def build_feeds(lines: DataFrame, output_dir: str) -> DataFrame:
    """Build every ``feed`` in the modes ``plain`` and ``stats``, and return each build's status.

    Completed builds overwrite their partition of ``index`` and, in stats mode, of ``stats``.
    Aborted builds write to neither and are recorded in ``aborted`` with file, line and reason. All
    feeds are processed in a single pass, so runtime does not grow with the number of feeds.
    """
    counts = PostingCounts.of(lines, min_confidence=0.0, by=["feed"]).stored()
    feeds = counts.rows.select("feed").distinct()
    builds = _union_build_modes(plain=feeds, stats=feeds)
    rejected = _union_build_modes(
        plain=counts.rejected(PLAIN_REJECTS, "feed"),
        stats=counts.rejected(SCORED_REJECTS, "feed"),
    )
    aborted = overwrite_table(
        rejected.groupBy(*_BUILD_KEY)
        .agg(F.min(struct("line_id", "file_name", "line_class")).alias("first"))
        .select(*_BUILD_KEY, "first.*"),
        f"{output_dir}/aborted",
    )

    # Add a placeholder row per build so that builds with no postings are still written.
    postings = _union_build_modes(
        plain=counts.postings(), stats=counts.scored_postings()
    ).unionByName(builds, allowMissingColumns=True)
    completed = join_lookup(postings, aborted, _BUILD_KEY, "anti")
    posting_lists = checkpoint(
        build_posting_lists_with_stats(completed, [*_BUILD_KEY, "object_type"])
    )
    build_sizes = checkpoint(
        posting_lists.groupBy(*_BUILD_KEY).agg(
            count("object_type").alias("object_types"),
            F.sum("document_count").alias("postings"),
        )
    )
    output = (
        posting_lists.filter(col("object_type").isNotNull())
        .unionByName(
            build_sizes.filter(col("postings") == 0).select(*_BUILD_KEY),
            allowMissingColumns=True,
        )
        .hint("rebalance", *_BUILD_KEY)
    )
    quoted = output.withColumn("documents", quoted_spelling(col("documents")))
    plain = output.withColumn("documents", plain_spelling(col("documents")))
    write_stats(
        quoted.filter(col("build_mode") == "stats"), f"{output_dir}/stats", ["feed"]
    )
    write_index(plain, f"{output_dir}/index", _BUILD_KEY)

    return (
        build_sizes.withColumn("status", lit("completed"))
        .unionByName(
            aborted.withColumn("status", lit("aborted")), allowMissingColumns=True
        )
        .withColumnRenamed("line_id", "first_bad_line_id")
        .select(
            "feed",
            "build_mode",
            "status",
            "first_bad_line_id",
            "object_types",
            "postings",
        )
    )


def _union_build_modes(plain: DataFrame, stats: DataFrame) -> DataFrame:
    return plain.withColumn("build_mode", lit("plain")).unionByName(
        stats.withColumn("build_mode", lit("stats")), allowMissingColumns=True
    )
