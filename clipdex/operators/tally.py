"""Compute all input aggregates for an index build with one parse and one shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from clipdex.functions.confidence import to_index_precision, meets_threshold
from clipdex.functions.record_rules import BAD_CONFIDENCE, WRONG_SHAPE
from clipdex.operators.postings import POSTING_KEYS
from clipdex.operators.records import parse_lines
from clipdex.sources.workspace import save_step

# Classes of valid JSON lines that each build type rejects. The plain build never reads confidences.
PLAIN_REJECTS = (WRONG_SHAPE,)
SCORED_REJECTS = (WRONG_SHAPE, BAD_CONFIDENCE)

QUARANTINE_COLUMNS = ("line_id", "file_name", "line_class", "raw_line")
QUARANTINE_SCHEMA = (
    "line_id bigint, file_name string, line_class string, raw_line string"
)


@dataclass(frozen=True)
class PostingCounts:
    """Per-posting counts and rejected lines from JSON Lines input.

    Parsing dominates the cost of a build, and the counts are far smaller than the input. A job with
    several outputs therefore materializes the counts and derives every output from them.
    """

    rows: DataFrame
    by: tuple[str, ...]

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        min_confidence: float | None = None,
        by: Sequence[str] = (),
        *,
        bulk: bool = False,
    ) -> PostingCounts:
        """Count postings per ``by`` group from ``raw_line``, ``file_name`` and ``line_id`` rows.

        If ``min_confidence`` is None, confidences are not read and no object counts as scored.
        ``bulk`` is forwarded to :func:`parse_lines`.
        """
        is_rejected = col("line_class").isin(*SCORED_REJECTS)
        # Each line is counted on its first exploded row. Prepend a null type for rejected lines
        # so that their raw text stays out of the posting rows.
        types = col("object_types")
        entries = when(is_rejected, array_prepend(types, lit(None))).otherwise(types)
        is_first = zeroifnull("_place") == 0
        confidence = get("confidences", col("_place"))
        is_scored = (
            col("_rejected").isNull()
            & col("object_type").isNotNull()
            & meets_threshold(confidence, lit(min_confidence))
        )
        rows = (
            parse_lines(lines, scored=min_confidence is not None, bulk=bulk)
            .withColumn("_rejected", when(is_rejected, struct(*QUARANTINE_COLUMNS)))
            .select("*", posexplode_outer(entries).alias("_place", "object_type"))
            .groupBy(
                *by, *POSTING_KEYS, when(is_first, col("_rejected")).alias("rejected")
            )
            .agg(
                count_if(is_first).alias("lines"),
                count("object_type").alias("instances"),
                count_if(is_scored).alias("scored_instances"),
                F.sum(when(is_scored, to_index_precision(confidence))).alias(
                    "confidence_sum"
                ),
            )
        )
        return cls(rows, tuple(by))

    def stored(self) -> PostingCounts:
        """Return a copy materialized to a table, so each output reads only the data it needs."""
        return replace(self, rows=save_step(self.rows))

    def postings(self) -> DataFrame:
        """Return all postings with ``instances``, ``scored_instances`` and ``confidence_sum``."""
        return self.rows.filter(col("object_type").isNotNull()).drop(
            "rejected", "lines"
        )

    def scored_postings(self) -> DataFrame:
        """Return postings that meet the threshold; ``instances`` counts only qualifying objects."""
        return self.rows.filter(col("scored_instances") > 0).select(
            *self.by,
            *POSTING_KEYS,
            col("scored_instances").alias("instances"),
            "confidence_sum",
        )

    def rejected(
        self, classes: Sequence[str] = SCORED_REJECTS, *passthrough_cols: str
    ) -> DataFrame:
        """Return rejected lines of the given classes (all by default) in the quarantine schema."""
        return self.rows.filter(col("rejected.line_class").isin(*classes)).select(
            *passthrough_cols, "rejected.*"
        )

    def report(self) -> DataFrame:
        """Return one row counting input lines, distinct types, typed objects and indexed documents."""
        indexed_document = when(col("object_type").isNotNull(), col("document_id"))
        return self.rows.agg(
            coalesce(F.sum("lines"), lit(0)).alias("input_lines"),
            count_distinct("object_type").alias("object_types"),
            coalesce(F.sum("instances"), lit(0)).alias("total_pairs"),
            count_distinct(indexed_document).alias("unique_documents"),
        )
