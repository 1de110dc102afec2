"""Test the files and tables that jobs write to disk, in addition to the rows they return."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from clipdex.jobs import maintenance
from clipdex.jobs.load import open_archive
from clipdex.jobs.strict_feeds import build_feeds
from clipdex.operators.archive import Archive
from clipdex.plans import lines
from clipdex.sources.workspace import checkpoint, save_step, get_shared_folder
from tests.support import (
    assert_rows,
    timestamp_at,
    create_dataframe,
    make_json_record,
    collect_sorted_rows,
    read_output_lines,
)

POSTINGS_SCHEMA = "object_type string, document_id string"


@pytest.fixture
def archive(spark):
    index_lines = [
        ("a", "car\td1,d2"),
        ("a", "dog\td1"),
        ("b", "car\td1"),
        ("c", "cat\td3"),
    ]
    return Archive.load(
        create_dataframe(
            spark,
            "index_lines",
            [(line_id, *line) for line_id, line in enumerate(index_lines)],
        )
    )


def create_changes_df(spark, *changes):
    rows = [
        (change_id, *change, timestamp_at(0), timestamp_at(0))
        for change_id, change in enumerate(changes)
    ]
    return create_dataframe(spark, "document_changes", rows)


def read_lines_by_partition(folder):
    return {
        path.name.partition("=")[2]: read_output_lines(path)
        for path in folder.glob("*=*")
    }


def test_strict_builds_publish_only_completed_feeds(spark, tmp_path):
    def run_build(*feeds_and_lines):
        rows = [
            (line_id, feed, f"{feed}.jsonl", 1, timestamp_at(0), line)
            for line_id, (feed, line) in enumerate(feeds_and_lines)
        ]
        build_feeds(create_dataframe(spark, "detection_lines", rows), str(tmp_path))

    run_build(
        ("broken", make_json_record("old", ("car", 1))),
        ("quiet", make_json_record("old", ("car", 1))),
    )
    run_build(
        ("broken", make_json_record("new", ("car", 1))),
        ("broken", "[]"),
        ("sloppy", make_json_record("d", ("dog", None))),
        ("quiet", ""),
    )
    expected_in_both_modes = {"broken": ["car\told"], "quiet": [""]}
    assert (
        read_lines_by_partition(tmp_path / "index/build_mode=stats")
        == expected_in_both_modes
    )
    assert read_lines_by_partition(tmp_path / "index/build_mode=plain") == {
        **expected_in_both_modes,
        "sloppy": ["dog\td"],
    }
    assert_rows(
        spark.read.parquet(str(tmp_path / "aborted")),
        [
            ("plain", "broken", 1, "broken.jsonl", "wrong_shape"),
            ("stats", "broken", 1, "broken.jsonl", "wrong_shape"),
            ("stats", "sloppy", 2, "sloppy.jsonl", "bad_confidence"),
        ],
    )


def test_removal_rewrites_only_affected_files_and_empties_those_without_postings(
    spark, archive, tmp_path
):
    changes_df = create_changes_df(
        spark, ("d1", "remove", None), ("d3", "rename", "d4")
    )
    maintenance.remove_documents(archive, changes_df, str(tmp_path))
    assert read_lines_by_partition(tmp_path) == {"a": ["car\td2"], "b": [""]}


def test_removal_is_idempotent_and_preserves_other_ids(spark, tmp_path):
    index_lines = [
        (0, "a", "car\td1 ,a,d1"),
        (1, "a", "dog\t,d1"),
        (2, "a", 'cat\t"",d1'),
    ]
    changes_df = create_changes_df(spark, ("d1", "remove", None))
    archive = Archive.load(create_dataframe(spark, "index_lines", index_lines))
    maintenance.remove_documents(archive, changes_df, str(tmp_path / "first"))
    reloaded = open_archive(spark, str(tmp_path / "first/*"))
    expected_postings = [("car", "a"), ("car", "d1 "), ("dog", ""), ("cat", '""')]
    assert_rows(reloaded.postings().drop("index_file"), expected_postings)
    assert_rows(
        maintenance.remove_documents(reloaded, changes_df, str(tmp_path / "second")), []
    )


def test_renamed_postings_are_merged(spark, archive, tmp_path):
    changes_df = create_changes_df(spark, ("d1", "rename", "x"), ("x", "rename", "d2"))
    maintenance.apply_renames(archive, changes_df, str(tmp_path))
    assert_rows(
        spark.read.parquet(str(tmp_path)), [("car", "d2"), ("dog", "d2"), ("cat", "d3")]
    )


def test_extended_index_has_one_line_per_type(spark, archive, tmp_path):
    new_postings_df = create_dataframe(
        spark,
        POSTINGS_SCHEMA,
        [("car", "d0"), ("car", "d0"), ("car", "d1"), ("cow", "d5")],
    )
    maintenance.extend_archive(archive, new_postings_df, str(tmp_path / "index"))
    assert read_output_lines(tmp_path / "index") == [
        "car\td0,d1,d2",
        "cat\td3",
        "cow\td5",
        "dog\td1",
    ]
    assert spark.read.parquet(str(tmp_path / "index_postings")).count() == 6


def test_chunked_export_overwrites_previous_output(spark, tmp_path):
    for document_ids in ("vwxyz", "abc"):
        postings_df = create_dataframe(
            spark,
            POSTINGS_SCHEMA,
            [("car", document_id) for document_id in document_ids],
        )
        maintenance.export_chunks(postings_df, str(tmp_path), chunk_size=2)
    assert read_output_lines(tmp_path) == ["car\t0\ta,b", "car\t1\tc"]


def test_posting_table_is_overwritten_and_readable_by_name(
    spark, awkward_dir, empty_dir, tmp_path
):
    expected = collect_sorted_rows(
        lines.posting_table(spark, awkward_dir, str(tmp_path), "test_postings")
    )
    assert_rows(spark.sql("SELECT * FROM test_postings"), expected)
    lines.posting_table(spark, empty_dir, str(tmp_path), "test_postings")
    assert_rows(spark.sql("SELECT * FROM test_postings"), [])


def test_quarantine_contains_each_rejected_line_with_raw_text(
    spark, awkward_dir, tmp_path
):
    classified_df = lines.line_classes(spark, awkward_dir, str(tmp_path))
    rejected_df = classified_df.filter(
        "line_class IN ('wrong_shape', 'bad_confidence')"
    ).join(spark.read.parquet(f"{awkward_dir}/detection_lines.parquet"), "line_id")
    expected = collect_sorted_rows(
        rejected_df.select("line_id", "file_name", "line_class", "raw_line")
    )
    assert expected
    assert_rows(spark.read.parquet(str(tmp_path)), expected)


@pytest.mark.parametrize("save", [checkpoint, save_step])
def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark, save):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    assert shared_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(shared_dir.iterdir())
    assert save(spark.range(5)).count() == 5
    (output_dir,) = set(shared_dir.iterdir()) - existing_paths
    assert list(output_dir.glob("part-*"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))
