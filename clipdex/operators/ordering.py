"""Skew-resistant ranking and ordered aggregation for groups of any size.

A window or sorted list normally sends an entire group to one task. Here, rows are first
range-partitioned by (group, sort key) into *slices* of roughly equal size, so a large group is
sorted by many tasks and only the per-slice summaries are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from clipdex.operators.joins import join_lookup
from clipdex.sources.workspace import checkpoint

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``place``.

    Spark applies this kind of window limit in every task, both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, measures: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``running_<measure>`` and the group's ``total_<measure>``.

    Keys must not be null, and ``order`` must have no ties within a group.
    """
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def running_total(measure: str) -> Column:
        return (col(f"_before_{measure}") + F.sum(measure).over(running_window)).alias(
            f"running_{measure}"
        )

    return _sort_into_slices(df, keys, order, measures).select(
        *df.columns,
        *map(running_total, measures),
        *(f"total_{measure}" for measure in measures),
    )


def add_row_numbers(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``.

    Keys must not be null, and ``order`` must have no ties within a group.
    """
    row_number = col("_before_rows") + col("_serial") - col("_first_serial") + 1
    return _sort_into_slices(
        df.withColumn("rows", lit(1)), keys, order, ["rows"]
    ).select(
        *df.columns, row_number.alias("place"), col("total_rows").alias("group_size")
    )


def split_into_chunks(
    df: DataFrame, keys: Sequence[str], column: str, size: int
) -> DataFrame:
    """Sort each group's distinct values and split them into arrays of at most ``size``.

    Returns the keys, a 0-based ``chunk_no``, the ``group_size`` and the sorted array ``chunk``.
    """
    chunk_no = call_function("div", col("place") - 1, lit(size)).alias("chunk_no")
    return (
        add_row_numbers(df.select(*keys, column), keys, [column])
        .groupBy(*keys, chunk_no, "group_size")
        .agg(sort_array(collect_list(column)).alias("chunk"))
    )


def concat_sorted(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    separator: str,
    *,
    order: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Concatenate each group's values into a string, ascending by ``order`` and then by value.

    Returns the keys, ``value_count``, ``joined`` and the group's total of each column in ``sums``.
    Nulls are skipped, so an all-null group yields an empty string.

    Each slice sorts and concatenates its own values; a group's final task only combines the
    partial results. The output is still a single value and therefore limited to 2 GB.
    :func:`split_into_chunks` has no such limit.
    """
    items = collect_list(when(col(column).isNotNull(), struct(*order, column)))
    sorted_values = (
        sort_array(items)[column] if order else sort_array(collect_list(column))
    )
    totals = [F.sum(name).alias(name) for name in sums]
    partial_results = (
        df.select(*keys, *order, column, *sums)
        .repartitionByRange(*keys, *order, column)
        .withColumn("_slice", spark_partition_id())
        .groupBy(*keys, "_slice")
        .agg(
            F.count(column).alias("value_count"),
            array_join(sorted_values.cast("array<string>"), separator).alias("_piece"),
            *totals,
        )
    )
    part = when(col("value_count") > 0, col("_piece"))
    return partial_results.groupBy(*keys).agg(
        F.sum("value_count").alias("value_count"),
        concat_ordered_parts(col("_slice"), part, separator).alias("joined"),
        *totals,
    )


def concat_ordered_parts(sort_key: Column, part: Column, separator: str) -> Column:
    """Concatenate a small number of strings per group in ``sort_key`` order, skipping nulls."""
    parts = collect_list(struct(sort_key.alias("place"), part.alias("piece")))
    return array_join(sort_array(parts)["piece"], separator)


def _sort_into_slices(
    df: DataFrame, keys: Sequence[str], order: Order, measures: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, then attach each slice's offsets within its group.

    ``_serial`` increments within a ``_slice``, where the row's group starts at ``_first_serial``.
    ``_before_<measure>`` sums the group's preceding slices; ``total_<measure>`` sums all of them.
    """
    # Checkpoint to fix the sampled range boundaries, which must match for both consumers below.
    sliced = checkpoint(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
        .withColumn("_all_rows", lit(True))
    )
    # These windows have one row per slice, so the shuffle partition count bounds their size.
    group_keys = list(keys) or ["_all_rows"]
    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy(*group_keys, "_slice")
        .agg(
            F.min("_serial").alias("_first_serial"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .select(
            *keys,
            "_slice",
            "_first_serial",
            *(
                F.sum(measure).over(group_window).alias(f"total_{measure}")
                for measure in measures
            ),
            *(
                zeroifnull(F.sum(measure).over(preceding_window)).alias(
                    f"_before_{measure}"
                )
                for measure in measures
            ),
        )
    )
    return join_lookup(sliced, offsets, [*keys, "_slice"])
