"""Skew-resistant equi-joins using broadcasting or key salting.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a
shuffle, which is not true of the most common join here: a DataFrame joined to its own aggregate.
A side is broadcast only after its size has been measured.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from clipdex.sources.workspace import checkpoint

# Config key and default for the number of output rows a join key may produce before it is salted.
ROWS_PER_SALT_SETTING = "spark.clipdex.rowsPerSalt"
_DEFAULT_ROWS_PER_SALT = 1_000_000

# Expected sample count for a key that fills one salt. Sets the skew detection sampling fraction.
_SAMPLES_PER_SALT = 10_000

# Each salt replicates a key's lookup rows; more than a few per partition do not improve balance.
_SALTS_PER_PARTITION = 8

_FIELD_BYTES = 8
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


class Lookup:
    """The smaller side of one or more joins, materialized and measured in a single pass.

    It is broadcast if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both sides are shuffled and skewed keys are salted. Skew detection needs an extra
    scan of the other side's join keys, so that side should be materialized or cheap to compute.

    Additional aggregates are computed in the same pass and stored by name in ``figures``.
    """

    def __init__(
        self,
        rows: DataFrame,
        materialize: Callable[[DataFrame], DataFrame] = checkpoint,
        **aggregates: Column,
    ):
        row_bytes = sum(
            _estimate_bytes(col(field.name), field.dataType) for field in rows.schema
        )
        aggregates["bytes"] = zeroifnull(F.sum(row_bytes))
        observation = Observation()
        self.rows = materialize(
            rows.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        )
        self.figures = observation.get
        self.is_small = self.figures["bytes"] <= _get_broadcast_threshold(
            rows.sparkSession
        )

    def join_to(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        names: Sequence[str] = (),
        keyed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``facts.join(lookup, keys, how)`` for inner, left, semi and anti joins.

        ``names`` renames the lookup's columns for this join. If ``facts`` is the result of other
        joins, pass a materialized DataFrame with the same keys as ``keyed_like`` to use for skew
        detection. Streaming facts cannot be counted in advance, so they are never salted.
        """
        keys = list(keys)
        # Checkpointed columns are ambiguous with their source's columns until they are re-aliased.
        lookup = self.rows.toDF(*(names or self.rows.columns))
        if self.is_small:
            return facts.join(broadcast(lookup), keys, how)
        if facts.isStreaming:
            return _shuffle_join(facts, lookup, keys, how)
        skewed_keys = _find_skewed_keys(
            facts if keyed_like is None else keyed_like, lookup, keys
        )
        return _salted_join(facts, lookup, skewed_keys, keys, how)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a single-use :class:`Lookup`."""
    return Lookup(lookup).join_to(facts, keys, how)


def get_rows_per_salt(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should join."""
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(_DEFAULT_ROWS_PER_SALT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _shuffle_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Force a sort-merge join.

    Spark's size estimates ignore ``explode``, so it might otherwise broadcast a large side.
    """
    return facts.join(lookup.hint("merge"), keys, how)


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    skewed_keys: DataFrame,
    keys: list[str],
    how: str,
) -> DataFrame:
    """Join with skewed keys salted, replicating their lookup rows once per salt."""
    if skewed_keys.isEmpty():
        return _shuffle_join(facts, lookup, keys, how)

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return rows.join(broadcast(skewed_keys), keys, "left").select(
            *rows.columns, salt
        )

    num_salts = coalesce("_salts", lit(1))
    # The partition ID distinguishes duplicate rows and, unlike a random number, is stable on retry.
    fact_hash = xxhash64(*facts.columns, spark_partition_id())
    salted_facts = with_salt(facts, pmod(fact_hash, num_salts).alias("_salt"))
    salted_lookup = with_salt(
        lookup, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return _shuffle_join(salted_facts, salted_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _find_skewed_keys(
    facts: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Return keys that produce too many rows for one task, with their salt count in ``_salts``.

    Row counts are estimated from a sample. They affect only task assignment, not the join result.

    At most one key per shuffle partition is returned. This bounds the broadcast without missing
    significant skew: any lower-ranked key produces fewer rows than an average partition.
    """
    spark = facts.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLES_PER_SALT / get_rows_per_salt(spark))

    def sample_keys(rows: DataFrame, is_fact: bool) -> DataFrame:
        return rows.select(*keys, lit(is_fact).alias("_is_fact")).sample(
            fraction, seed=0
        )

    fact_count, lookup_count = (
        greatest(count_if(condition) / fraction, lit(1.0))
        for condition in (col("_is_fact"), ~col("_is_fact"))
    )
    num_salts = ceil(
        fact_count * least(lookup_count / get_rows_per_salt(spark), lit(1.0))
    )
    return checkpoint(
        sample_keys(facts, True)
        .union(sample_keys(lookup, False))
        .groupBy(*keys)
        .agg(num_salts.alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(num_partitions)
        .withColumn(
            "_salts", least("_salts", lit(_SALTS_PER_PARTITION * num_partitions))
        )
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in Spark's row format, in bytes."""
    fixed_bytes = lit(_FIELD_BYTES).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        content_bytes = aggregate(
            value, fixed_bytes, lambda acc, x: acc + _estimate_bytes(x, element_type)
        )
    else:
        return fixed_bytes
    return coalesce(fixed_bytes + content_bytes, fixed_bytes)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * _BYTE_UNITS[unit]
