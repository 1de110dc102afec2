"""Parquet tables hash-partitioned on one column, so that a lookup scans only a few buckets.

A folder name such as ``bucket_of_64=7`` encodes the bucket count and bucket id. Readers therefore
need no configuration, and any tool that reads partitioned Parquet can read the whole table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from clipdex.sources.filesystem import glob

# Config key for the number of buckets. The value defaults to the number of cores, and is rounded
# up to a power of two and capped at _MAX_BUCKETS.
BUCKETS_SETTING = "spark.clipdex.buckets"
_MAX_BUCKETS = 2**14

_BUCKET_PREFIX = "bucket_of_"


def create_bucketed_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Create a writer that buckets and sorts by ``key``, splitting skewed buckets across files."""
    spark = df.sparkSession
    requested_buckets = int(
        spark.conf.get(BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism))
    )
    num_buckets = min(1 << (requested_buckets - 1).bit_length(), _MAX_BUCKETS)
    bucket_col = f"{_BUCKET_PREFIX}{num_buckets}"
    bucketed_df = df.withColumn(bucket_col, key_hash(key) % num_buckets).hint(
        "rebalance", bucket_col
    )
    writer = bucketed_df.sortWithinPartitions(bucket_col, key).write.partitionBy(
        bucket_col
    )
    return writer.option("partitionOverwriteMode", "static")


def write_bucketed_table(df: DataFrame, path: str, key: str) -> DataFrame:
    """Overwrite the bucketed table at ``path`` and read it back."""
    create_bucketed_writer(df, key).parquet(path, mode="overwrite")
    if not list_bucket_folders(df.sparkSession, path, None):
        # For empty input, write one empty bucket so that readers can infer the schema.
        df.limit(0).write.parquet(f"{path}/{_BUCKET_PREFIX}1=0")
    return read_buckets(df.sparkSession, path, None)


def read_buckets(
    spark: SparkSession, path: str, hashes: Collection[int] | None
) -> DataFrame:
    """Read the buckets selected by :func:`list_bucket_folders`."""
    if folders := list_bucket_folders(spark, path, hashes):
        return spark.read.parquet(*folders)
    return spark.read.parquet(f"{path}/{_BUCKET_PREFIX}*").limit(0)


def key_hash(key: Column | str) -> Column:
    """Return the hash used to assign a key's bucket. It is independent of the bucket count."""
    return pmod(xxhash64(key), lit(_MAX_BUCKETS))


def collect_key_hashes(key: str) -> Column:
    """Return an aggregate that collects the distinct :func:`key_hash` values (at most 16,384)."""
    return collect_set(key_hash(key))


def list_bucket_folders(
    spark: SparkSession, path: str, hashes: Collection[int] | None
) -> list[str]:
    """List the bucket folders under a path or glob that match ``hashes``, or all if it is None."""
    folders = glob(spark, f"{path}/{_BUCKET_PREFIX}*=*")
    if hashes is None:
        return folders
    bucket_specs = [
        tuple(map(int, folder.rpartition(_BUCKET_PREFIX)[2].split("=")))
        for folder in folders
    ]
    target_specs = {
        (num_buckets, value % num_buckets)
        for num_buckets in dict(bucket_specs)
        for value in hashes
    }
    return [
        folder for folder, spec in zip(folders, bucket_specs) if spec in target_specs
    ]
