"""Tests for lookup joins, which broadcast if the measured size is small and salt keys otherwise."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from clipdex.operators.joins import (
    ROWS_PER_SALT_SETTING,
    Lookup,
    join_lookup,
    get_shuffle_partitions,
)
from clipdex.sources.workspace import checkpoint
from tests.support import (
    assert_rows,
    create_dataframe,
    get_max_partition_fraction,
    collect_sorted_rows,
    count_shuffled_rows,
    settings,
)


@pytest.fixture
def facts(spark):
    keys = ["hot"] * 200 + ["unmatched"] * 30 + [None] * 9 + list("abcdefgh")
    return create_dataframe(
        spark, "key string, fact int", [(key, i) for i, key in enumerate(keys)]
    )


@pytest.fixture
def lookup(spark):
    return create_dataframe(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(as_if_large, facts, lookup, how):
    assert_rows(
        join_lookup(facts, lookup, ["key"], how),
        collect_sorted_rows(facts.join(lookup, "key", how)),
    )


def test_salting_distributes_hot_key_across_partitions(as_if_large, facts, lookup):
    assert get_max_partition_fraction(join_lookup(facts, lookup, ["key"])) < 1 / 3


def test_salting_distributes_duplicate_rows_across_partitions(
    spark, as_if_large, lookup
):
    duplicates_df = spark.range(0, 400, numPartitions=100).select(
        lit("hot").alias("key")
    )
    joined_df = join_lookup(checkpoint(duplicates_df), lookup, ["key"])
    assert joined_df.count() == 800
    assert get_max_partition_fraction(joined_df) < 1 / 3


def test_key_with_few_fact_rows_but_high_fanout_is_salted(spark, as_if_large, facts):
    lookup_df = create_dataframe(
        spark, "key string, label int", [("hot", label) for label in range(300)]
    )
    with settings(spark, {ROWS_PER_SALT_SETTING: "500"}):
        assert (
            get_max_partition_fraction(join_lookup(facts, lookup_df, ["key"])) < 1 / 3
        )


def test_lookup_row_replication_is_bounded_by_partition_count(spark, as_if_large):
    skewed_df = spark.range(3000).select(lit("hot").alias("key"), "id")
    shuffled_rows = count_shuffled_rows(
        spark, lambda: join_lookup(skewed_df, skewed_df, ["key"], "semi").collect()
    )
    assert shuffled_rows < 3000 * 10 * get_shuffle_partitions(spark)


def test_hot_key_is_detected_from_estimated_counts_without_losing_rows(
    spark, as_if_large, lookup
):
    join_key = when(col("id") >= 1000, "hot").otherwise("a").alias("key")
    with settings(spark, {ROWS_PER_SALT_SETTING: "20000"}):
        joined_df = join_lookup(
            spark.range(1_000_000).select(join_key, "id"), lookup, ["key"], "semi"
        )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_lookup_is_not_broadcast_when_spark_underestimates_its_size(spark, capsys):
    exploded_df = spark.range(1).select(explode(sequence("id", lit(5000))).alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        join_lookup(exploded_df, exploded_df, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_lookup_computes_extra_metrics_while_measuring_size(lookup):
    assert Lookup(lookup, labels=F.sum("label")).figures["labels"] == 10


def test_measured_size_determines_broadcast_eligibility(spark):
    def make_lookup(text_length):
        return Lookup(
            create_dataframe(
                spark, "key int, ids array<string>", [(1, ["x" * text_length] * 10)]
            )
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert make_lookup(50).is_small
        assert not make_lookup(200).is_small
