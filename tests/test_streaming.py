"""Tests for streaming jobs, restarting for each new input and replaying an already written batch."""

from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clipdex.jobs.word_index import WordIndex
from clipdex.operators.archive import Archive
from clipdex.sources.workspace import get_shared_folder
from clipdex.streaming.base import read_table_stream, read_line_stream
from clipdex.streaming.indexing import PostingStream, TypeStatsStream, WordIndexStream
from clipdex.streaming.removals import RemovalStream, union_detections_and_removals
from clipdex.streaming.retention import RollingIndexStream
from clipdex.streaming.searching import AlertStream, CallStream
from clipdex.streaming.timelines import HourlyTypeStream, PresenceStream
from tests.support import (
    create_arrow_table,
    assert_rows,
    timestamp_at,
    get_scanned_buckets,
    create_dataframe,
    make_json_record,
)


class StreamingJobHarness:
    """Manage a streaming job's output path and one source directory per input table."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0
        self.output = str(folder / "output")

    def deliver(self, table, *rows):
        """Write rows to a new Parquet file and return the table's streaming DataFrame."""
        source_dir = self.folder / table
        source_dir.mkdir(exist_ok=True)
        self.files += 1
        pq.write_table(
            create_arrow_table(table, rows), source_dir / f"{self.files}.parquet"
        )
        return read_table_stream(self.spark, table, str(source_dir))


@pytest.fixture
def inboxes(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def run(job, stream):
    job.start(stream).awaitTermination()


def run_with_crash_recovery(job, stream):
    """Crash the job after it writes its tables but before Spark commits the batch, then restart."""
    write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise InterruptedError("planned crash")

    with mock.patch.object(job, "write_batch", write_and_crash):
        with pytest.raises(StreamingQueryException, match="planned crash"):
            run(job, stream)
    run(job, stream)


def make_line_row(line_id, landed, text):
    return line_id, "feed", "file", 1, timestamp_at(landed), text


def make_detection_row(
    detection_id, document_id, object_type, seen=0, landed=0, confidence=1.0
):
    seen_at = None if seen is None else timestamp_at(seen)
    return (
        detection_id,
        "feed",
        document_id,
        object_type,
        confidence,
        seen_at,
        timestamp_at(landed),
    )


def test_postings_accumulate_and_schema_mismatches_are_quarantined_once(spark, inboxes):
    job = PostingStream(spark, inboxes.output)
    initial_rows = [
        make_line_row(1, 50, make_json_record("d", ("car", 1))),
        make_line_row(2, 50, "{"),
    ]
    run(job, inboxes.deliver("detection_lines", *initial_rows))
    assert_rows(job.postings.read(), [("car", "d", 1, timestamp_at(50))])

    invalid_rows = [make_line_row(4, 60, "[]"), make_line_row(5, 60, None)]
    late_rows = [
        make_line_row(3, 10, make_json_record("d", ("car", "high"), ("dog", 1))),
        *invalid_rows,
    ]
    run_with_crash_recovery(job, inboxes.deliver("detection_lines", *late_rows))
    assert_rows(
        job.postings.read(),
        [("car", "d", 2, timestamp_at(10)), ("dog", "d", 1, timestamp_at(10))],
    )
    assert_rows(job.quarantine.read(), [(4, "file", "wrong_shape", "[]")])


def test_builds_postings_from_text_file_stream(spark, inboxes, tmp_path):
    (tmp_path / "text").mkdir()
    for name in "ab":
        (tmp_path / "text" / name).write_text(
            make_json_record("d", ("car", 1)) + "\n[]\n"
        )
    job = PostingStream(spark, inboxes.output)
    run(job, read_line_stream(spark, str(tmp_path / "text"), files_per_batch=1))
    assert job.postings.last_batch() == 1
    assert_rows(job.postings.read().drop("first_landed_at"), [("car", "d", 2)])
    assert job.quarantine.read().count() == 2


def test_repeated_batches_do_not_leak_temp_files(spark, inboxes):
    for line_id in range(20):
        inboxes.deliver(
            "detection_lines",
            make_line_row(line_id, 0, make_json_record("d", ("car", 1))),
        )
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    initial_paths = set(scratch_dir.iterdir())
    job = PostingStream(spark, inboxes.output)
    run(
        job,
        read_table_stream(
            spark, "detection_lines", str(inboxes.folder / "detection_lines"), 1
        ),
    )
    assert job.postings.last_batch() == 19
    assert_rows(job.postings.read(), [("car", "d", 20, timestamp_at(0))])
    assert set(scratch_dir.iterdir()) == initial_paths


def test_type_stats_count_distinct_documents_across_batches(spark, inboxes):
    job = TypeStatsStream(spark, inboxes.output, min_confidence=0.5)
    initial_row = make_line_row(
        1, 0, make_json_record("d", ("car", 0.5), ("car", 0.25), ("dog", 1))
    )
    run(job, inboxes.deliver("detection_lines", initial_row))
    assert_rows(job.totals.read(), [("car", 1, 1, 0.5), ("dog", 1, 1, 1.0)])

    new_rows = [
        make_line_row(2, 0, make_json_record("d", ("car", 1))),
        make_line_row(3, 0, make_json_record("", ("car", 0.75))),
    ]
    run_with_crash_recovery(job, inboxes.deliver("detection_lines", *new_rows))
    assert_rows(job.totals.read(), [("car", 2, 3, 0.75), ("dog", 1, 1, 1.0)])


def test_notes_are_indexed_once(spark, inboxes):
    job = WordIndexStream(spark, inboxes.output)
    run(
        job,
        inboxes.deliver(
            "clip_notes",
            (1, None, timestamp_at(9), "Ba ba, bo"),
            (2, None, timestamp_at(9), None),
        ),
    )
    run_with_crash_recovery(
        job, inboxes.deliver("clip_notes", (3, None, timestamp_at(5), "BA"))
    )
    assert_rows(job.postings.read(), [("ba", 1, 2), ("bo", 1, 1), ("ba", 3, 1)])
    assert_rows(
        job.vocabulary.read(),
        [("ba", 2, 3, timestamp_at(5)), ("bo", 1, 1, timestamp_at(9))],
    )
    queries_df = create_dataframe(spark, "word_queries", [(7, "ba", "bo")])
    assert_rows(
        WordIndex(spark, inboxes.output).search(queries_df, ["not"]), [(7, "not", 3)]
    )


def test_hourly_counts_include_late_detections_and_ignore_duplicates(spark, inboxes):
    job = HourlyTypeStream(spark, inboxes.output)
    duplicate_row = make_detection_row(1, "d", "car", 3599)
    week_seconds = 7 * 86400
    run(
        job,
        inboxes.deliver(
            "detections",
            duplicate_row,
            duplicate_row,
            make_detection_row(2, "d", "car", week_seconds),
        ),
    )
    late_rows = [
        make_detection_row(3, "d", "car"),
        make_detection_row(4, "e", "car"),
        make_detection_row(5, "d", "car", 3600),
    ]
    null_time_row = make_detection_row(6, "d", "car", None)
    run_with_crash_recovery(
        job, inboxes.deliver("detections", duplicate_row, *late_rows, null_time_row)
    )
    assert_rows(
        job.hours.read(),
        [
            (timestamp_at(0), "car", 3, 2),
            (timestamp_at(3600), "car", 1, 1),
            (timestamp_at(week_seconds), "car", 1, 1),
        ],
    )


def test_state_store_uses_rocksdb_with_requested_partition_count(spark, inboxes):
    original_conf = spark.conf.getAll
    job = HourlyTypeStream(spark, inboxes.output)
    query = job.start(
        inboxes.deliver("detections", make_detection_row(1, "d", "car")), partitions=2
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 2
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert spark.conf.getAll == original_conf


def test_late_detection_merges_two_intervals(spark, inboxes):
    job = PresenceStream(spark, inboxes.output)
    initial_rows = [
        make_detection_row(n, "d", "car", seen)
        for n, seen in enumerate([0, 0, 600, 900.000001])
    ]
    run(job, inboxes.deliver("detections", *initial_rows))
    assert job.intervals.read().count() == 3

    run_with_crash_recovery(
        job,
        inboxes.deliver(
            "detections", initial_rows[0], make_detection_row(9, "d", "car", 300)
        ),
    )
    assert_rows(
        job.intervals.read(),
        [
            ("d", "car", timestamp_at(0), timestamp_at(600), 4),
            ("d", "car", timestamp_at(900.000001), timestamp_at(900.000001), 1),
        ],
    )


def test_alert_fires_once_when_last_required_term_arrives(spark, inboxes):
    queries = [
        (1, None, "AND", ["car", "dog", "car"], None, 0.5),
        (2, None, "or", ["car", "dog"], None, None),
        (3, None, "not", ["car"], ["cat"], None),
    ]
    job = AlertStream(
        spark, inboxes.output, create_dataframe(spark, "saved_queries", queries)
    )
    null_confidence_row = make_detection_row(2, "d", "dog", landed=2, confidence=None)
    run(
        job,
        inboxes.deliver(
            "detections",
            make_detection_row(1, "d", "car", landed=1),
            null_confidence_row,
        ),
    )
    assert_rows(job.alerts.read(), [(2, "d", timestamp_at(1))])

    new_rows = [
        make_detection_row(n, "d", object_type, landed=n)
        for n, object_type in ((3, "dog"), (4, "dog"), (5, "car"))
    ]
    run_with_crash_recovery(job, inboxes.deliver("detections", *new_rows))
    run(job, inboxes.deliver("detections", *new_rows))
    assert_rows(
        job.alerts.read(), [(2, "d", timestamp_at(1)), (1, "d", timestamp_at(3))]
    )


def test_search_calls_are_processed_once_and_missing_files_are_reported(spark, inboxes):
    index_rows = [(1, "a", "car\td1,d2"), (2, "a", "dog\td2"), (3, "b", "car\td9")]
    job = CallStream(
        spark,
        inboxes.output,
        Archive.load(create_dataframe(spark, "index_lines", index_rows)),
    )
    run(
        job,
        inboxes.deliver(
            "search_calls", (1, "a", timestamp_at(0), False, "", ["car", "dog"], None)
        ),
    )
    new_calls = [
        (call_id, file, timestamp_at(0), stats, "car", None, None)
        for call_id, file, stats in ((2, "b", False), (3, "c", False), (4, "a", True))
    ]
    run_with_crash_recovery(
        CallStream(spark, inboxes.output), inboxes.deliver("search_calls", *new_calls)
    )
    assert_rows(job.hits.read(), [(1, "d2", "and"), (2, "d9", "search")])
    assert_rows(job.errors.read(), [(3, "c")])
    single_call_df = create_dataframe(spark, "search_calls", new_calls[:1])
    assert len(get_scanned_buckets(job.archive_for(single_call_df).lists)) == 1


def test_removals_delete_detections_regardless_of_arrival_order(spark, inboxes):
    def stage_events(detections, *removals):
        changes = [
            (0, clip, "remove", None, timestamp_at(event_time), timestamp_at(0))
            for clip, event_time in removals
        ]
        return union_detections_and_removals(
            inboxes.deliver("detections", *detections),
            inboxes.deliver("document_changes", *changes),
        )

    job = RemovalStream(spark, inboxes.output)
    null_time_row = make_detection_row(3, "d", "dog", None)
    initial_rows = [
        make_detection_row(1, "d", "car", 10),
        make_detection_row(2, "d", "car", 11),
        null_time_row,
    ]
    run(job, stage_events(initial_rows, ("e", 10)))
    assert_rows(job.postings.read(), [("car", "d", 2), ("dog", "d", 1)])

    late_rows = [
        *initial_rows,
        make_detection_row(4, "e", "car", 10),
        make_detection_row(5, "e", "cat", 11),
    ]
    run_with_crash_recovery(job, stage_events(late_rows, ("d", 10), ("d", 5), ("e", 1)))
    assert_rows(job.postings.read(), [("car", "d", 1), ("cat", "e", 1)])


def test_days_expire_permanently_based_on_latest_ingestion_time(spark, inboxes):
    def make_row(detection_id, seen_day, landed_day, document_id="d"):
        return make_detection_row(
            detection_id, document_id, "car", seen_day * 86400, landed_day * 86400
        )

    def make_expected_postings(counts_by_day):
        return [
            (timestamp_at(0).date() + timedelta(day), "car", "d", n)
            for day, n in counts_by_day.items()
        ]

    job = RollingIndexStream(spark, inboxes.output, retention_days=3)
    assert_rows(job.postings(), [])
    initial_rows = [
        make_row(1, 0, 1),
        make_row(2, 1, 1),
        make_row(2, 1, 1),
        make_row(3, 90, 1),
        make_row(4, -2, 1),
    ]
    run(job, inboxes.deliver("detections", *initial_rows))
    assert_rows(job.postings(), make_expected_postings({0: 1, 1: 1, 90: 1}))

    invalid_row = make_row(7, 3, 3, document_id=None)
    run_with_crash_recovery(
        job,
        inboxes.deliver(
            "detections",
            *initial_rows,
            make_row(5, 0, 2),
            make_row(6, 1, 2),
            invalid_row,
        ),
    )
    run(job, inboxes.deliver("detections", make_row(8, 0, 3)))
    assert_rows(job.postings(), make_expected_postings({1: 2, 90: 1}))
    state_df = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(job.progress_folder)
    )
    assert_rows(state_df.select("key.id"), [(2,), (3,), (6,)])
