"""Reports on parsed JSON lines: detector output and the effect of confidence thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from clipdex.functions.record_rules import (
    BAD_CONFIDENCE,
    BLANK,
    GOOD,
    MALFORMED,
    WRONG_SHAPE,
)
from clipdex.operators.joins import join_lookup
from clipdex.operators.postings import POSTING_KEYS
from clipdex.operators.records import UNKNOWN_DOCUMENT, extract_scored_objects
from clipdex.sources.workspace import checkpoint


def compute_type_distribution(counts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top types by ``instances``, as ``place``, ``object_type`` and ``pair_count``."""
    top_types = (
        counts.groupBy("object_type")
        .agg(F.sum("instances").alias("pair_count"))
        .orderBy(desc("pair_count"), "object_type")
        .limit(limit)
    )
    ranked = sort_array(collect_list(struct(-col("pair_count"), *top_types.columns)))
    return (
        top_types.agg(ranked.alias("ranked"))
        .select(posexplode("ranked").alias("index", "leader"))
        .select(
            (col("index") + 1).alias("place"), "leader.object_type", "leader.pair_count"
        )
    )


def compute_feed_health(records: DataFrame) -> DataFrame:
    """Count dropped, resent and unknown-document lines per feed and landing date.

    A valid line counts as resent if it duplicates an earlier line in the same feed. Lines are
    compared by SHA-256 digest to avoid shuffling the raw text.
    """
    line_class = col("line_class")
    counters = {
        "total_lines": lit(True),
        **{
            f"{name}_lines": line_class == name
            for name in (BLANK, MALFORMED, WRONG_SHAPE, BAD_CONFIDENCE)
        },
        "unknown_id_lines": col("candidate_count") == 0,
        "good_lines": line_class == GOOD,
    }
    landed_on = col("landed_at").cast("date")
    digest = when(line_class == GOOD, unhex(sha2("raw_line", 256)))
    # A single pass yields one row per day and one per distinct line, with its first-seen date.
    day_and_digest_counts = (
        records.withColumns({"day": landed_on, "digest": digest})
        .groupingSets([["feed", "day"], ["feed", "digest"]], "feed", "day", "digest")
        .agg(
            min_by(landed_on, "line_id").alias("landed_on"),
            *(count_if(condition).alias(name) for name, condition in counters.items()),
        )
    )
    is_daily_row = col("day").isNotNull()
    return (
        day_and_digest_counts.groupBy("feed", "landed_on")
        .agg(
            *(F.sum(when(is_daily_row, col(name))).alias(name) for name in counters),
            count("digest").alias("first_sent"),
        )
        .withColumn("resent_lines", col("good_lines") - col("first_sent"))
        .drop("good_lines", "first_sent")
    )


def sweep_thresholds(records: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Count the instances and documents that would be indexed per type at each threshold.

    ``thresholds`` must be ascending. The ``step`` column is an index into it.
    """
    step_columns = [f"step_{step}" for step in range(len(thresholds))]
    posting_counts = (
        extract_scored_objects(records, thresholds[0])
        .groupBy(*POSTING_KEYS)
        .agg(
            *(
                count_if(col("confidence") >= threshold).alias(column)
                for column, threshold in zip(step_columns, thresholds)
            )
        )
    )
    step_stats = [
        struct(
            F.sum(column).alias("total_instances"),
            count_if(col(column) > 0).alias("document_count"),
        )
        for column in step_columns
    ]
    return (
        posting_counts.groupBy("object_type")
        .agg(array(*step_stats).alias("kept"))
        .select("object_type", posexplode_outer("kept").alias("step", "at_step"))
        .select("object_type", "step", "at_step.*")
    )


def diff_detector_runs(records: DataFrame) -> DataFrame:
    """Return the types each document gained or lost between its first and last detector run."""
    # Keep records without objects as a null type, because they still show that a run took place.
    run_ranges = checkpoint(
        records.withColumn("object_type", explode_outer("object_types"))
        .filter(col("document_id") != UNKNOWN_DOCUMENT)
        .groupBy(*POSTING_KEYS)
        .agg(
            F.min("detector_run").alias("first_run"),
            F.max("detector_run").alias("last_run"),
        )
    )
    reprocessed = (
        run_ranges.groupBy("document_id")
        .agg(F.min("first_run").alias("old_run"), F.max("last_run").alias("new_run"))
        .filter(col("old_run") < col("new_run"))
    )
    in_old = col("first_run") == col("old_run")
    in_new = col("last_run") == col("new_run")
    return (
        join_lookup(run_ranges, reprocessed, ["document_id"])
        .filter(col("object_type").isNotNull() & (in_old != in_new))
        .select(
            "document_id",
            "object_type",
            when(in_new, "gained").otherwise("lost").alias("difference"),
            "old_run",
            "new_run",
        )
    )
