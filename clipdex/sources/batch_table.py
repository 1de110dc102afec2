"""A merge-on-read Parquet table that is updated in batches without rewriting existing data.

Each batch's changes go to a separate folder, which becomes visible once Spark writes its
``_SUCCESS`` marker. Readers merge the folders. To limit their number, every 16 batches are
compacted into one folder, every 16 of those are compacted again, and so on, so a row is rewritten
once per 16x growth in the number of batches::

    table/merged-0000000255/     batches 0 to 255
    table/merged-0000000271/     batches 256 to 271
    table/changes-0000000272/

Rewriting a batch overwrites its folder, so retries are idempotent. Concurrent writers are not
supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from clipdex.sources.buckets import list_bucket_folders, create_bucketed_writer
from clipdex.sources.filesystem import glob

NO_BATCH = -1

_BATCH_COLUMN = "_batch"
_CHANGES = "changes"
_MERGED = "merged"

MergeFunction = Callable[[DataFrame], DataFrame]


def latest(column: str) -> Column:
    """Return an aggregate for :func:`merge_by_key` that keeps the latest batch's value."""
    return max_by(column, _BATCH_COLUMN)


def merge_by_key(
    keys: Sequence[str], **aggregations: Callable[[str], Column]
) -> MergeFunction:
    """Build a merge function that groups by ``keys`` and applies each column's aggregation."""

    def merge(changes: DataFrame) -> DataFrame:
        return changes.groupBy(*keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )

    return merge


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table at ``path``. Without a ``merge`` function, batches are appended.

    A row is deleted when its ``deleted_at_zero`` column merges to 0. Setting ``bucketed_by``
    enables bucket pruning when reading specific values of that column.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFunction | None = None
    deleted_at_zero: str | None = None
    bucketed_by: str | None = None
    folders_per_merge: int = 16

    def last_batch(self) -> int:
        """Return the highest committed batch id, or :data:`NO_BATCH` if there is none."""
        return max((batch_id for batch_id, _ in self._complete()), default=NO_BATCH)

    def read(
        self, as_of: int | None = None, hashes: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot after batch ``as_of``.

        Given ``hashes`` from ``collect_key_hashes``, a bucketed table scans only matching buckets.
        """
        return self._without_deleted(self._merged(self._live_folders(as_of), hashes))

    def commit(self, batch_id: int, changes: DataFrame) -> None:
        """Commit the changes of the next batch, or retry the last batch."""
        start_batch = self._first_merged(batch_id - 1)
        if (
            start_batch < batch_id - 1
            and (batch_id - 1, _MERGED) not in self._complete()
        ):
            merged_df = self._merged(self._live_folders(batch_id - 1, start_batch))
            # Tombstones must be retained as long as older rows exist.
            self._write(
                merged_df if start_batch else self._without_deleted(merged_df),
                _MERGED,
                batch_id - 1,
            )
        self._write(changes, _CHANGES, batch_id)

    def superseded_folders(self) -> list[str]:
        """List folders replaced by compaction. Delete them once no active reader needs them."""
        live_folders = self._live_folders(None)
        all_folders = (
            self._folder(kind, batch_id) for batch_id, kind in self._complete()
        )
        return [folder for folder in all_folders if folder not in live_folders]

    def _first_merged(self, end_batch: int) -> int:
        """Return the first batch id of the compaction range that ends at ``end_batch``."""
        num_batches = 1
        while (
            end_batch > 0
            and (end_batch + 1) % (num_batches * self.folders_per_merge) == 0
        ):
            num_batches *= self.folders_per_merge
        return end_batch + 1 - num_batches

    def _live_folders(self, end_batch: int | None, start_batch: int = 0) -> list[str]:
        folders = []
        for batch_id, kind in sorted(self._complete(), reverse=True):
            if batch_id >= start_batch and (end_batch is None or batch_id <= end_batch):
                folders.append(self._folder(kind, batch_id))
                end_batch = (
                    self._first_merged(batch_id) if kind == _MERGED else batch_id
                ) - 1
        return folders

    def _complete(self) -> list[tuple[int, str]]:
        markers = glob(self.spark, f"{self.path}/{{{_CHANGES},{_MERGED}}}-*/_SUCCESS")
        name_parts = (marker.split("/")[-2].split("-") for marker in markers)
        return [(int(batch_id), kind) for kind, batch_id in name_parts]

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}-{batch_id:010d}"

    def _merged(
        self, folders: list[str], hashes: Collection[int] | None = None
    ) -> DataFrame:
        if self.bucketed_by:
            folders = [
                bucket
                for path in folders
                for bucket in list_bucket_folders(self.spark, path, hashes)
            ]
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        changes = self.spark.read.schema(
            f"{self.schema}, {_BATCH_COLUMN} bigint"
        ).parquet(*folders)
        return self._conform(self.merge(changes) if self.merge else changes)

    def _without_deleted(self, df: DataFrame) -> DataFrame:
        return df.filter(col(self.deleted_at_zero) != 0) if self.deleted_at_zero else df

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        df = self._conform(df).withColumn(_BATCH_COLUMN, lit(batch_id).cast("bigint"))
        writer = (
            create_bucketed_writer(df, self.bucketed_by)
            if self.bucketed_by
            else df.write
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._folder(kind, batch_id), mode="overwrite"
        )
