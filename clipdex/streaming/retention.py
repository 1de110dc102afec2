"""A rolling index of footage within the retention period, which keeps streaming state bounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_from_unix_date,
    explode,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

from clipdex.operators.detections import filter_indexable
from clipdex.operators.postings import POSTING_KEYS
from clipdex.sources.filesystem import exists
from clipdex.streaming.base import StreamJob, stream_settings

_SECONDS_PER_DAY = 86_400
_POSTINGS_SCHEMA = (
    "seen_on date, object_type string, document_id string, instances bigint"
)


class RollingIndexStream(StreamJob):
    """Counts detections per event date, type and document over the last ``retention_days``.

    The watermark is the latest ``landed_at`` date minus the retention period. The postings and
    the IDs used for deduplication are held in Spark's state store under ``folder``. Spark
    therefore evicts an expired day from both, drops late detections for that day, and deletes
    the state files that held it.
    """

    def __init__(self, spark: SparkSession, folder: str, retention_days: int = 14):
        super().__init__(folder)
        self.spark = spark
        self.retention_days = retention_days

    def prepare(self, stream: DataFrame) -> DataFrame:
        ingestion_days = stream.select(_start_of_day_utc("landed_at"))
        detections = (
            filter_indexable(stream)
            .filter(col("seen_at").isNotNull())
            .select(_start_of_day_utc("seen_at"), "detection_id", *POSTING_KEYS)
            .unionByName(ingestion_days, allowMissingColumns=True)
        )
        # Spark uses the minimum of the two watermarks, so a camera clock running ahead cannot
        # evict state early. The watermark still advances on days without a valid detection.
        delay = f"{self.retention_days} days"
        return (
            detections.withWatermark("day", delay)
            .unionByName(
                ingestion_days.withWatermark("day", delay), allowMissingColumns=True
            )
            .withColumn("id", explode(array_compact(array("detection_id"))))
            .dropDuplicates(["id", "day"])
            .groupBy("day", *POSTING_KEYS)
            .count()
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        # Force evaluation so that the batch is committed to the state store.
        rows.write.format("noop").mode("append").save()

    def postings(self) -> DataFrame:
        """Return retained counts per date, type and document as of the last committed batch."""
        if not exists(self.spark, f"{self.progress_folder}/commits/[0-9]*"):
            return self.spark.createDataFrame([], _POSTINGS_SCHEMA)
        with stream_settings(self.spark):
            state = self.spark.read.format("statestore").load(self.progress_folder)
        epoch_days = (unix_seconds("key.day") / _SECONDS_PER_DAY).cast("int")
        return state.select(
            date_from_unix_date(epoch_days).alias("seen_on"),
            *(f"key.{name}" for name in POSTING_KEYS),
            col("value.count").alias("instances"),
        )


def _start_of_day_utc(timestamp_col: str) -> Column:
    """Truncate a timezone-naive timestamp to midnight UTC, as a ``day`` column for watermarking."""
    epoch_days = unix_date(col(timestamp_col).cast("date")).cast("bigint")
    return timestamp_seconds(epoch_days * _SECONDS_PER_DAY).alias("day")
