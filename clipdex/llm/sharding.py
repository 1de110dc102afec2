"""Stratified sharding that preserves the corpus's source distribution in every shard.

The rows of each source are ordered by a seeded hash and given evenly spaced fractional ranks
between 0 and 1. Sorting all rows by that rank interleaves the sources proportionally, so any
contiguous range, and therefore every shard, matches the overall distribution. Both sorts are
range-partitioned, so a skewed source is spread across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from clipdex.llm.rows import attach_rows, row_key, stratum_key, row_struct
from clipdex.operators.ordering import add_row_numbers
from clipdex.sources.workspace import checkpoint

_SHARD_COLUMNS = ("shard", "slot")


def assign_shards(
    df: DataFrame, num_shards: int, *, by: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row, and each source's count in a shard is within about one
    row of its proportional share. The result depends on the data and the seed, not on partitioning.

    Nulls in ``by`` form their own stratum. Duplicate rows each get a slot, existing ``shard`` and
    ``slot`` columns are replaced, and empty input returns an empty DataFrame. Both sorts shuffle
    all columns, so pass narrow rows; :func:`write_shards` handles this for wide ones.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    shuffle_key = xxhash64(lit(seed), row_key()).alias("shuffle_key")
    tiebreaker = monotonically_increasing_id().alias("serial")
    keyed = checkpoint(
        df.select(row_struct(), stratum_key(by), shuffle_key, tiebreaker)
    )
    fractional_rank = (col("place") - 0.5) / col("group_size")
    ranked = add_row_numbers(keyed, ["stratum"], ["shuffle_key", "serial"]).select(
        "row", "stratum", "shuffle_key", fractional_rank.alias("fraction")
    )
    position = col("place") - 1
    total_rows = col("group_size")
    shard = _integer_divide(position * num_shards, total_rows)
    shard_start = _integer_divide(
        shard * total_rows + (num_shards - 1), lit(num_shards)
    )
    sharded = add_row_numbers(
        ranked, [], ["fraction", "shuffle_key", "stratum"]
    ).select(
        "row", shard.cast("int").alias("shard"), (position - shard_start).alias("slot")
    )
    return _unpack_rows(sharded, df)


def write_shards(
    df: DataFrame, path: str, num_shards: int, *, by: str = "source", seed: int = 0
) -> None:
    """Write ``df`` as Parquet to new ``<path>/shard=<n>`` partitions, sorted by ``slot``.

    Shards are assigned using row digests. A large shard is written by multiple tasks, and its
    file names sort in slot order.
    """
    keys = df.select(col(by).alias("source"), row_key())
    sharded = _unpack_rows(
        attach_rows(assign_shards(keys, num_shards, seed=seed), df), df
    )
    ordered = sharded.repartitionByRange(*_SHARD_COLUMNS).sortWithinPartitions(
        *_SHARD_COLUMNS
    )
    ordered.write.partitionBy("shard").parquet(path)


def _unpack_rows(sharded: DataFrame, original: DataFrame) -> DataFrame:
    data_cols = [
        name for name in original.columns if name.lower() not in _SHARD_COLUMNS
    ]
    return sharded.select(
        *(col("row")[name].alias(name) for name in data_cols), *_SHARD_COLUMNS
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
