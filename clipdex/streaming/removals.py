"""Maintain postings from two streams: detections and document removal requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from clipdex.operators.detections import filter_indexable
from clipdex.operators.joins import Lookup
from clipdex.operators.postings import POSTING_KEYS
from clipdex.sources.batch_table import BatchTable, merge_by_key
from clipdex.sources.buckets import key_hash
from clipdex.sources.workspace import checkpoint
from clipdex.streaming.base import StreamJob, deduplicate_stream

_DETECTION_KEYS = (*POSTING_KEYS, "seen_at")


def union_detections_and_removals(
    detections: DataFrame, changes: DataFrame
) -> DataFrame:
    """Union indexable detections and removals into the input for :class:`RemovalStream`."""
    removals = changes.filter(col("change_kind") == "remove").select(
        "document_id", col("changed_at").alias("removed_at")
    )
    indexable_detections = filter_indexable(detections).select(
        "detection_id", *_DETECTION_KEYS
    )
    return indexable_detections.unionByName(removals, allowMissingColumns=True)


class RemovalStream(StreamJob):
    """Maintains ``postings``, excluding detections at or before a document's latest removal.

    Either side may arrive first, so both are stored: ``removals`` filters later arrivals, and
    ``sightings`` holds the detections that a new removal may retract. Only the latest removal per
    document is kept, whereas a stream-stream join would pair every request with every detection
    of its document. Both tables are bucketed by document, and each batch reads only the buckets
    for the documents it references.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.removals = BatchTable(
            spark,
            f"{folder}/removals",
            "document_id string, removed_at timestamp_ntz",
            merge_by_key(["document_id"], removed_at=F.max),
            bucketed_by="document_id",
        )
        self.sightings = BatchTable(
            spark,
            f"{folder}/sightings",
            "object_type string, document_id string, seen_at timestamp_ntz, instances bigint",
            merge_by_key(_DETECTION_KEYS, instances=F.sum),
            deleted_at_zero="instances",
            bucketed_by="document_id",
        )
        self.postings = BatchTable(
            spark,
            f"{folder}/postings",
            "object_type string, document_id string, instances bigint",
            merge_by_key(POSTING_KEYS, instances=F.sum),
            deleted_at_zero="instances",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        is_removal = col("removed_at").isNotNull()
        seen_at = col("seen_at")
        is_deleted = is_removal & (seen_at.isNull() | (seen_at <= col("removed_at")))
        events = Lookup(
            rows,
            removed=collect_set(when(is_removal, key_hash("document_id"))),
            seen=collect_set(when(~is_removal, key_hash("document_id"))),
        )
        new_removals = self.removals.merge(events.rows.filter(is_removal))
        stored_removals = self.removals.read(batch_id - 1, events.figures["seen"])
        matched_removals = stored_removals.join(
            events.rows.select("document_id").distinct(), "document_id", "semi"
        )
        latest_removals = Lookup(
            self.removals.merge(new_removals.union(matched_removals))
        )

        # Retract deleted detections that are already stored; drop those that are new in this batch.
        stored_detections = self.sightings.read(batch_id - 1, events.figures["removed"])
        new_detections = events.rows.filter(~is_removal).select(*_DETECTION_KEYS)
        detections = stored_detections.unionByName(
            new_detections, allowMissingColumns=True
        )
        count_delta = when(is_deleted, -col("instances")).when(
            col("instances").isNull(), 1
        )
        joined = latest_removals.join_to(detections, ["document_id"], "left")
        deltas = joined.withColumn("instances", count_delta).dropna(subset="instances")
        merged_deltas = checkpoint(self.sightings.merge(deltas))
        self.removals.commit(batch_id, new_removals)
        self.sightings.commit(batch_id, merged_deltas)
        self.postings.commit(batch_id, self.postings.merge(merged_deltas))
