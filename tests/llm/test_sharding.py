"""Tests that shards are balanced, stratified by source, and independent of input partitioning."""

from collections import Counter

import pyarrow.parquet as pq

from clipdex.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns
from tests.support import assert_rows, collect_sorted_rows

SOURCES = Counter({"web": 700, "books": 211, None: 90, "": 2})


def corpus(spark):
    return make_documents_df(
        spark, [(n, f"text {n}", None, s) for n, s in enumerate(SOURCES.elements())]
    )


def assert_contiguous_and_balanced(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_every_shard_and_prefix_preserves_source_proportions(spark, as_if_large):
    rows = sorted(
        assign_shards(corpus(spark), 7).select("shard", "slot", "source").collect()
    )
    assert_contiguous_and_balanced([row[:2] for row in rows], 7)
    rows_by_shard = [[row for row in rows if row.shard == shard] for shard in range(7)]
    for subset in rows_by_shard + [
        rows[:length] for length in range(10, len(rows), 37)
    ]:
        source_counts = Counter(row.source for row in subset)
        for source, size in SOURCES.items():
            assert abs(source_counts[source] - len(subset) * size / SOURCES.total()) < 2


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    baseline = collect_sorted_rows(assign_shards(corpus(spark), 7))
    assert (
        collect_sorted_rows(assign_shards(corpus(spark).repartition(3), 7)) == baseline
    )
    reassigned = set(
        collect_sorted_rows(assign_shards(corpus(spark), 7, seed=1))
    ) - set(baseline)
    assert len(reassigned) > 0.9 * len(baseline)


def test_assigns_edge_case_and_duplicate_rows_with_more_shards_than_rows(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).withColumnRenamed(
        "lang", "shard"
    )
    sharded_df = assign_shards(docs_df, 24)
    assert sharded_df.columns == [*docs_df.drop("shard").columns, "shard", "slot"]
    assert_rows(sharded_df.select("doc_id", "text"), rows)
    assert_contiguous_and_balanced(
        collect_sorted_rows(sharded_df.select("shard", "slot")), 24
    )


def test_written_shards_contain_all_rows_sorted_by_slot(spark, as_if_large, tmp_path):
    docs_df = corpus(spark).union(corpus(spark).limit(50))
    write_shards(with_clashing_columns(docs_df), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select(docs_df.columns), collect_sorted_rows(docs_df))
    for shard_dir in tmp_path.glob("shards/shard=*"):
        tables = (
            pq.ParquetFile(path).read(["slot"])
            for path in sorted(shard_dir.glob("part-*"))
        )
        assert [slot for table in tables for slot in table["slot"].to_pylist()] == list(
            range(351)
        )
