"""Posting tables that are updated incrementally from new JSON lines, without a full rebuild."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from clipdex.operators.joins import Lookup, join_lookup
from clipdex.operators.postings import POSTING_KEYS
from clipdex.operators.records import UNKNOWN_DOCUMENT
from clipdex.operators.tally import QUARANTINE_SCHEMA, PostingCounts
from clipdex.sources.batch_table import BatchTable, merge_by_key, latest
from clipdex.sources.buckets import collect_key_hashes
from clipdex.sources.workspace import passing_scratch

_log = logging.getLogger(__name__)


class IncrementalIndex:
    """Scored postings of uploaded files. Ingestion is idempotent: each file is counted once.

    ``merged_files`` tracks the ingested files. ``postings`` is written last and is the commit
    point of a batch: partial writes to the other tables are ignored and overwritten on retry.
    """

    def __init__(self, spark: SparkSession, folder: str, min_confidence: float = 0.0):
        self.min_confidence = min_confidence
        self.merged_files = BatchTable(
            spark, f"{folder}/merged_files", "file_name string"
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.postings = BatchTable(
            spark,
            f"{folder}/postings",
            "object_type string, document_id string, instances bigint, confidence_sum double,"
            " file_count bigint, last_landed_at timestamp_ntz",
            merge_by_key(
                POSTING_KEYS,
                instances=F.sum,
                confidence_sum=F.sum,
                file_count=F.sum,
                last_landed_at=F.max,
            ),
        )

    def merge(
        self, lines: DataFrame, on_progress: Callable[[str], None] = _log.info
    ) -> bool:
        """Merge the lines of complete files into the index. Return whether any file was new.

        ``on_progress`` is called with a message after each step.
        """
        with passing_scratch(lines.sparkSession):
            return self._merge(lines, on_progress)

    def _merge(self, lines: DataFrame, on_progress: Callable[[str], None]) -> bool:
        last_batch = self.postings.last_batch()
        input_files = lines.select("file_name").distinct()
        new_files = Lookup(
            input_files.join(self.merged_files.read(last_batch), "file_name", "anti"),
            count=count("*"),
        )
        if not new_files.figures["count"]:
            return False

        new_lines = new_files.join_to(lines, ["file_name"], "semi")
        counts = PostingCounts.of(
            new_lines, self.min_confidence, by=["file_name", "landed_at"]
        ).stored()
        posting_deltas = (
            counts.scored_postings()
            .groupBy(*POSTING_KEYS)
            .agg(
                F.sum("instances").alias("instances"),
                F.sum("confidence_sum").alias("confidence_sum"),
                count_distinct("file_name").alias("file_count"),
                F.max("landed_at").alias("last_landed_at"),
            )
        )
        self.quarantine.commit(last_batch + 1, counts.rejected())
        self.merged_files.commit(last_batch + 1, new_files.rows)
        on_progress("recorded the files")
        self.postings.commit(last_batch + 1, posting_deltas)
        on_progress("merged the postings")
        return True


class LatestRunIndex:
    """Postings in which a newer ``detector_run`` of a document replaces its older ones.

    ``runs`` tracks each document's highest run, even one with no detections, so late-arriving
    lines from an older run have no effect. The id ``unknown`` is shared by many clips and is
    never replaced. Both tables are bucketed by document, and a batch reads only the buckets of
    its own documents. ``applied`` tracks the ids of the batches already processed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.applied = BatchTable(spark, f"{folder}/applied", "number bigint")
        self.runs = BatchTable(
            spark,
            f"{folder}/runs",
            "document_id string, current_run int",
            merge_by_key(["document_id"], current_run=F.max),
            bucketed_by="document_id",
        )
        self.postings = BatchTable(
            spark,
            f"{folder}/postings",
            "object_type string, document_id string, instances bigint, detector_run int",
            merge_by_key(POSTING_KEYS, instances=latest, detector_run=latest),
            deleted_at_zero="instances",
            bucketed_by="document_id",
        )

    def apply(self, batch_id: int, lines: DataFrame) -> bool:
        """Insert, update and delete the postings of the documents in ``lines``.

        Batches may arrive out of order. An already applied ``batch_id`` is skipped, returning False.
        """
        spark = lines.sparkSession
        last_batch = self.postings.last_batch()
        if (
            not self.applied.read(last_batch)
            .filter(col("number") == batch_id)
            .isEmpty()
        ):
            return False
        # As in IncrementalIndex, this write takes effect only once the postings are committed.
        self.applied.commit(
            last_batch + 1, spark.range(batch_id, batch_id + 1, 1, 1).toDF("number")
        )
        with passing_scratch(spark):
            self._upsert(last_batch, lines)
        return True

    def _upsert(self, last_batch: int, lines: DataFrame) -> None:
        counts = PostingCounts.of(lines, by=["detector_run"]).stored()
        incoming_runs = Lookup(
            counts.rows.filter(col("document_id").isNotNull())
            .groupBy("document_id")
            .agg(F.max("detector_run").alias("current_run")),
            hashes=collect_key_hashes("document_id"),
        )
        hashes = incoming_runs.figures["hashes"]
        existing_runs, existing_postings = (
            incoming_runs.join_to(
                table.read(last_batch, hashes), ["document_id"], "semi"
            )
            for table in (self.runs, self.postings)
        )
        current_runs = self.runs.merge(incoming_runs.rows.unionByName(existing_runs))

        is_current = (col("detector_run") == col("current_run")) | (
            col("document_id") == UNKNOWN_DOCUMENT
        )
        combined_postings = existing_postings.unionByName(
            counts.postings().select(*existing_postings.columns)
        )
        upserts_and_deletes = (
            join_lookup(combined_postings, current_runs, ["document_id"])
            .groupBy(*POSTING_KEYS)
            .agg(
                F.sum(when(is_current, col("instances")).otherwise(0)).alias(
                    "instances"
                ),
                F.max("detector_run").alias("detector_run"),
            )
        )
        self.quarantine.commit(last_batch + 1, counts.rejected())
        self.runs.commit(last_batch + 1, incoming_runs.rows)
        self.postings.commit(last_batch + 1, upserts_and_deletes)
