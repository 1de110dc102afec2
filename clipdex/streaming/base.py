"""Shared streaming utilities: sources, query startup and stateful first-occurrence tracking."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, current_timestamp, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from clipdex.sources.tables import SCHEMAS
from clipdex.sources.workspace import passing_scratch

# Most of these jobs accept arbitrarily late data, so their state is unbounded. Default to RocksDB
# to keep it off the executor heap, unless the session overrides the provider.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that commit micro-batches to batch tables under ``folder``.

    On restart, Spark replays the unfinished batch with the same batch ID and the tables overwrite
    that batch's earlier output, giving exactly-once semantics. Intermediate results are deleted
    at the end of each batch.
    """

    def __init__(self, folder: str):
        self.progress_folder = f"{folder}/progress"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream

    @abstractmethod
    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Commit the rows that :meth:`prepare` emitted for one micro-batch."""

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        Runs every ``trigger_interval`` (e.g. ``"1 minute"``) if given; otherwise processes the
        available input and stops. The number of shuffle ``partitions`` defaults to the session's
        and cannot change after the first start.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with stream_settings(stream.sparkSession, partitions):
            return (
                self.prepare(stream)
                .writeStream.outputMode("update")
                .option("checkpointLocation", self.progress_folder)
                .foreachBatch(self._write_and_tidy)
                .trigger(**trigger)
                .start()
            )

    def _write_and_tidy(self, rows: DataFrame, batch_id: int) -> None:
        with passing_scratch(rows.sparkSession):
            self.write_batch(rows, batch_id)


def read_table_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the input table's declared schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(input_dir)
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text lines from a directory, using the file modification time as ``landed_at``."""
    modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(input_dir)
        .select(
            lit(None).cast("bigint").alias("line_id"),
            col("_metadata.file_path").alias("file_name"),
            convert_timezone(None, lit("UTC"), modified_at).alias("landed_at"),
            col("value").alias("raw_line"),
        )
    )


def with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which is stable across replays, for :func:`is_new_group`."""
    return stream.withColumn("_batch_time", current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate that is true for groups first seen in the current batch.

    Requires the column added by :func:`with_batch_timestamp`.
    """
    return (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate rows. Unlike ``dropDuplicates``, this pre-aggregates before the shuffle."""
    groups = with_batch_timestamp(stream).groupBy(*stream.columns).agg(is_new_group())
    return groups.filter("is_new").drop("is_new")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across the writes of one commit, then unpersist it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@contextmanager
def stream_settings(
    spark: SparkSession, partitions: int | None = None
) -> Iterator[None]:
    """Temporarily apply the streaming config to the session.

    A query copies the session config when it starts, so it is safe to restore afterwards.
    """
    stream_conf = {
        key: spark.conf.get(key, default) for key, default in _STATE_SETTINGS.items()
    }
    if partitions:
        stream_conf["spark.sql.shuffle.partitions"] = str(partitions)
    original_conf = {key: spark.conf.get(key, None) for key in stream_conf}
    for key, value in stream_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
