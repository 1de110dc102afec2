"""Tests for incrementally updated tables and the batch jobs that maintain them."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from clipdex.jobs.incremental import IncrementalIndex, LatestRunIndex
from clipdex.sources.batch_table import NO_BATCH, BatchTable, merge_by_key, latest
from clipdex.sources.buckets import BUCKETS_SETTING, collect_key_hashes
from tests.support import (
    assert_rows,
    timestamp_at,
    get_scanned_buckets,
    create_dataframe,
    make_json_record,
    settings,
)

SCHEMA = "key string, amount bigint, note string"


@pytest.fixture
def table(spark, tmp_path):
    merge = merge_by_key(["key"], amount=F.sum, note=latest)
    return BatchTable(
        spark, str(tmp_path), SCHEMA, merge, "amount", "key", folders_per_merge=2
    )


def create_lines_df(spark, *rows):
    """Build detection lines from (file, detector run, line); ``file`` is also its arrival second."""
    full_rows = [
        (n, "feed", str(file), run, timestamp_at(file), line)
        for n, (file, run, line) in enumerate(rows)
    ]
    return create_dataframe(spark, "detection_lines", full_rows)


def test_changes_accumulate_across_retries_and_compactions(spark, table):
    batches = [[("a", 1, "first"), ("b", 2, "x")], [("a", 2, "second")], [], []]
    batches += [[("b", -2, "x"), ("a", -1, "third")], [("a", 1, "fourth")], []]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            table.commit(batch_id, create_dataframe(spark, SCHEMA, rows))

    assert_rows(table.read(), [("a", 3, "fourth")])
    assert_rows(table.read(as_of=0), batches[0])
    assert sorted(Path(folder).name for folder in table.superseded_folders()) == [
        *(f"changes-000000000{batch_id}" for batch_id in range(6)),
        "merged-0000000001",
    ]
    compacted_df = spark.read.parquet(f"{table.path}/merged-0000000005")
    assert_rows(compacted_df.select("key", "amount"), [("a", 0), ("b", -2)])


def test_read_by_key_hash_prunes_buckets(spark, table):
    df = create_dataframe(spark, SCHEMA, [(f"key-{i}", 1, "x") for i in range(200)])
    for batch_id, num_buckets in enumerate(["4", "13"]):
        with settings(spark, {BUCKETS_SETTING: num_buckets}):
            table.commit(batch_id, df)
    hashes = df.filter("key = 'key-7'").agg(collect_key_hashes("key")).first()[0]
    assert len(get_scanned_buckets(table.read())) == 4 + 16
    assert len(get_scanned_buckets(table.read(hashes=hashes))) == 2
    assert_rows(table.read(hashes=hashes).filter("key = 'key-7'"), [("key-7", 2, "x")])


def test_uncommitted_batch_is_ignored(spark, table, tmp_path):
    writer = create_dataframe(spark, SCHEMA, [("a", 1, "x")]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        str(tmp_path / "changes-0000000000")
    )
    assert table.last_batch() == NO_BATCH
    assert_rows(table.read(), [])


def test_files_are_merged_exactly_once_despite_interruption_and_replay(spark, tmp_path):
    first = [
        (1, 1, make_json_record("d", ("car", 0.5))),
        (1, 1, make_json_record("d", ("car", 0.5))),
        (1, 1, "[]"),
    ]
    second = [
        (2, 1, make_json_record("d", ("car", 1), ("dog", -1))),
        (2, 1, make_json_record("d", ("cat", None))),
    ]
    third = [(3, 1, make_json_record("e", ("car", 0.25)))]
    index = IncrementalIndex(spark, str(tmp_path))
    assert index.merge(create_lines_df(spark, *first))

    index.postings = mock.Mock(
        wraps=index.postings, **{"commit.side_effect": InterruptedError}
    )
    with pytest.raises(InterruptedError):
        index.merge(create_lines_df(spark, *second))

    index = IncrementalIndex(spark, str(tmp_path))
    assert index.merge(create_lines_df(spark, *third))
    assert index.merge(create_lines_df(spark, *first, *second))
    assert not index.merge(create_lines_df(spark, *second, *third))
    assert_rows(
        index.postings.read(),
        [
            ("car", "d", 3, 2.0, 2, timestamp_at(2)),
            ("car", "e", 1, 0.25, 1, timestamp_at(3)),
        ],
    )
    assert_rows(
        index.quarantine.read().select("file_name", "line_class"),
        [("1", "wrong_shape"), ("2", "bad_confidence")],
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (0, 2, 1)])
def test_newer_run_replaces_document_and_older_run_is_ignored(spark, tmp_path, order):
    def make_row(run, document_id, *object_types):
        return (
            0,
            run,
            make_json_record(
                document_id, *((object_type, 1) for object_type in object_types)
            ),
        )

    batches = [
        [
            make_row(1, "d", "car", "dog"),
            make_row(1, "emptied", "car"),
            make_row(1, "unknown", "car"),
        ],
        [
            make_row(2, "d", "car", "cat"),
            make_row(2, "emptied"),
            make_row(3, "unknown", "dog"),
        ],
        [
            make_row(1, "d", "cow"),
            make_row(2, "d", "car"),
            make_row(1, "emptied", "cow"),
            make_row(2, "unknown", "dog"),
        ],
    ]
    index = LatestRunIndex(spark, str(tmp_path))
    for batch_id in order:
        assert index.apply(batch_id, create_lines_df(spark, *batches[batch_id]))
    assert not index.apply(1, create_lines_df(spark, *batches[1]))
    retained_postings = [("car", "unknown", 1, 1), ("dog", "unknown", 2, 3)]
    assert_rows(
        index.postings.read(),
        [("car", "d", 2, 2), ("cat", "d", 1, 2), *retained_postings],
    )
