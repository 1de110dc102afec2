"""Streaming event-time aggregations of detections. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack

from clipdex.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    hour_start,
    time_bucket_start,
)
from clipdex.operators.detections import filter_indexable
from clipdex.operators.postings import POSTING_KEYS
from clipdex.sources.batch_table import BatchTable, merge_by_key
from clipdex.streaming.base import StreamJob, deduplicate_stream

_HOUR_TYPE_KEYS = ("hour_start", "object_type")


class HourlyTypeStream(StreamJob):
    """Maintains ``hours``: detection and distinct document counts per event hour and type."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.hours = BatchTable(
            spark,
            f"{folder}/hours",
            "hour_start timestamp_ntz, object_type string, instances bigint, document_count bigint",
            merge_by_key(_HOUR_TYPE_KEYS, instances=F.sum, document_count=F.sum),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Emit two rows per detection to deduplicate detection and document IDs separately per hour.
        stacked_ids = stack(lit(2), "detection_id", lit(None), lit(None), "document_id")
        return deduplicate_stream(
            _filter_timestamped(stream).select(
                hour_start(col("seen_at")).alias("hour_start"),
                "object_type",
                stacked_ids.alias("detection_id", "document_id"),
            )
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        deltas = rows.groupBy(*_HOUR_TYPE_KEYS).agg(
            count("detection_id").alias("instances"),
            count("document_id").alias("document_count"),
        )
        self.hours.commit(batch_id, deltas)


class PresenceStream(StreamJob):
    """Maintains ``intervals``: the time ranges during which a type was visible in each document.

    Spark's session windows drop rows older than the watermark. Instead, each batch appends its
    intervals and the table merges those within ``max_gap_seconds`` of each other, so an
    arbitrarily late detection can still extend an interval or merge two.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_seconds: int = 300):
        super().__init__(folder)
        self.max_gap = max_gap_seconds * MICROS_PER_SECOND
        self.intervals = BatchTable(
            spark,
            f"{folder}/intervals",
            "document_id string, object_type string, first_seen timestamp_ntz,"
            " last_seen timestamp_ntz, instances bigint",
            self._stitch,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            _filter_timestamped(stream).select("detection_id", *POSTING_KEYS, "seen_at")
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        # Detections in one time bucket of width max_gap always share an interval. Pre-aggregating
        # them bounds the rows per posting by recording duration rather than by detection count.
        point_intervals = rows.withColumns(
            {
                "first_seen": col("seen_at"),
                "last_seen": col("seen_at"),
                "instances": lit(1),
                "stretch": time_bucket_start(
                    epoch_micros(col("seen_at")), self.max_gap
                ),
            }
        )
        self.intervals.commit(batch_id, self._stitch(_merge_intervals(point_intervals)))

    def _stitch(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy(*POSTING_KEYS).orderBy("first_seen")
        prev_max_end = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = epoch_micros(col("first_seen")) - epoch_micros(prev_max_end)
        return _merge_intervals(
            intervals.withColumn("follows_gap", gap > self.max_gap).withColumn(
                "stretch", count_if("follows_gap").over(window)
            )
        )


def _filter_timestamped(detections: DataFrame) -> DataFrame:
    return filter_indexable(detections).filter(col("seen_at").isNotNull())


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    merge_fn = merge_by_key(
        [*POSTING_KEYS, "stretch"], first_seen=F.min, last_seen=F.max, instances=F.sum
    )
    return merge_fn(intervals).drop("stretch")
