"""End-to-end tests for the index build and the CLI. Log lines in the input are synthetic."""

import gzip
from unittest import mock

import pytest

from clipdex.cli import main
from clipdex.functions.decoded_records import decoded_reading
from clipdex.jobs.build import BuildError, build, build_table
from clipdex.jobs.load import open_index, read_index_with_stats
from clipdex.jobs.stored_index import StoredIndex
from clipdex.operators.postings import IDS_PER_CHUNK
from clipdex.operators.tally import PostingCounts
from clipdex.sources.text_files import read_lines, write_index
from tests.support import (
    assert_rows,
    create_dataframe,
    make_json_record,
    count_shuffled_rows,
    settings,
    read_output_lines,
)

INVALID_CONFIDENCE_RECORD = make_json_record("d4", ("cat", "high"))


@pytest.fixture
def source(tmp_path):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    invalid_lines = ["", "WARN dropped frame", "[1]", INVALID_CONFIDENCE_RECORD]
    plain_lines = [make_json_record("d2", ("car", 0.5), ("door", 1)), *invalid_lines]
    (input_dir / "a.jsonl").write_text("\n".join(plain_lines) + "\n")
    gzip_lines = [
        make_json_record("d1", ("car", 1), ("car", 0.75)),
        make_json_record("d3", ("dog", 0.25)),
    ]
    (input_dir / "b.jsonl.gz").write_bytes(
        gzip.compress("\r\n".join(gzip_lines).encode())
    )
    return str(input_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "index")


def test_build_without_stats_ignores_confidence_and_reports_metrics(
    spark, source, output
):
    result = build(spark, source, output, 0.9)
    assert read_output_lines(output) == ["car\td1,d2", "cat\td4", "dog\td3", "door\td2"]
    assert_rows(
        result.quarantine.select("line_class", "raw_line"), [("wrong_shape", "[1]")]
    )
    for metric in (
        "input_lines: 7",
        "total_pairs: 6",
        "unique_documents: 4",
        "types:\n  car: 3",
    ):
        assert metric in result.summary()


@pytest.mark.parametrize("with_stats", [False, True])
def test_preview_shows_full_posting_lists_for_twenty_types(
    spark, tmp_path, output, with_stats
):
    document_ids = [f"clip-{i:05}" for i in range(IDS_PER_CHUNK + 50)]
    object_types = [f"type-{i:02}" for i in range(25)]
    lines = [
        make_json_record(document_id, (object_types[0], 1))
        for document_id in document_ids
    ]
    source = tmp_path / "lines.jsonl"
    source.write_text(
        "\n".join(
            [
                *lines,
                make_json_record(
                    "d", *((object_type, 1) for object_type in object_types[1:])
                ),
            ]
        )
    )
    result = build(spark, str(source), output, with_stats=with_stats)

    posting_lists = {object_types[0]: document_ids} | dict.fromkeys(
        object_types[1:20], ["d"]
    )
    expected = [
        (object_type, ",".join(ids), 1.0, len(ids))
        for object_type, ids in posting_lists.items()
    ]
    assert result.preview.collect() == [
        row if with_stats else row[:2] for row in expected
    ]
    assert read_output_lines(output)[0] == "\t".join(expected[0][:2])
    assert result.stored.chunks.filter(f"document_count > {IDS_PER_CHUNK}").isEmpty()


def test_postings_and_report_persist_after_failed_export(spark, source, output, capsys):
    with mock.patch("clipdex.jobs.build.write_index", side_effect=OverflowError):
        with pytest.raises(OverflowError):
            build(spark, source, output)
    assert (
        main(["search", f"{output}_postings", "--format", "table", "--search", "car"])
        == 0
    )
    assert capsys.readouterr().out.splitlines() == ["document_id", "d1", "d2"]
    assert spark.read.parquet(f"{output}_report").first()[:4] == (7, 4, 6, 4)
    assert spark.read.parquet(f"{output}_chunks").count() == 4
    assert spark.read.parquet(f"{output}_quarantine").count() == 1


def test_build_with_stats_writes_index_and_stats_directories(spark, source, output):
    result = build(spark, f"{source}/*.jsonl*", f"{output}/", "0.5", with_stats=True)
    assert read_output_lines(output) == ["car\td1,d2", "door\td2"]
    assert set(read_output_lines(f"{output}_with_stats")) == {
        "object_type,documents,avg_confidence,total_instances",
        'car,"d1,d2",0.75,3',
        "door,d2,1.0,1",
    }
    assert_rows(
        result.quarantine.select("raw_line"), [("[1]",), (INVALID_CONFIDENCE_RECORD,)]
    )


def test_build_interrupted_between_writes_is_detected_and_fixed_by_rerun(
    spark, source, output
):
    def stop_after_statistics(step):
        if step == "wrote the statistics":
            raise InterruptedError

    build(spark, source, output, 0.0, with_stats=True)
    with pytest.raises(InterruptedError):
        build(
            spark, source, output, 0.9, with_stats=True, progress=stop_after_statistics
        )
    with pytest.raises(BuildError, match="disagree on 2 types"):
        read_index_with_stats(spark, output)

    build(spark, source, output, 0.9, with_stats=True)
    expected = [("car", "d1", 1, 1.0, 1), ("door", "d2", 1, 1.0, 1)]
    assert_rows(read_index_with_stats(spark, output), expected)


@pytest.mark.parametrize("with_stats", [False, True])
def test_build_decodes_lines_once_in_arrow_batches(
    spark, source, output, capsys, with_stats
):
    with mock.patch.object(
        PostingCounts, "stored", autospec=True, side_effect=PostingCounts.stored
    ) as stored_spy:
        build(spark, source, output, with_stats=with_stats, safe_only=True)
    (call,) = stored_spy.call_args_list
    call.args[0].rows.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("ArrowEvalPython") == plan.count("read_records(") == 1
    assert 'concat({"values":[, _line' not in plan


def test_each_build_mode_batch_decodes_only_required_fields(spark, source, output):
    with mock.patch(
        "clipdex.operators.records.decoded_reading", wraps=decoded_reading
    ) as decode_spy:
        build(spark, source, f"{output}1")
        build(spark, f"{source}/*.jsonl*", f"{output}2", "0.5")
        build(spark, source, f"{output}3", 0.5, with_stats=True)
    assert [call.args[1] for call in decode_spy.call_args_list] == [False, False, True]
    unfiltered_lines = ["car\td1,d2", "cat\td4", "dog\td3", "door\td2"]
    assert (
        read_output_lines(f"{output}1")
        == read_output_lines(f"{output}2")
        == unfiltered_lines
    )
    assert read_output_lines(f"{output}3") == ["car\td1,d2", "door\td2"]


def test_writing_index_shuffles_each_posting_once(spark, output):
    postings_df = spark.range(30_000).selectExpr(
        "string(id % 3) object_type", "hex(id) document_id"
    )
    assert (
        count_shuffled_rows(spark, lambda: StoredIndex.write(postings_df, output))
        < 31_000
    )


def test_posting_lists_stay_sorted_across_files_and_splits(spark, as_if_large, output):
    expected = {"car": sorted(map(str, range(100_000))), "door": ["7"]}
    rows = [
        (object_type, document_id, 2)
        for object_type, ids in expected.items()
        for document_id in reversed(ids)
    ]
    postings_df = create_dataframe(
        spark, "object_type string, document_id string, instances long", rows
    )
    small_splits_conf = {
        "spark.sql.files.maxRecordsPerFile": "11000",
        "spark.sql.files.maxPartitionBytes": "30000",
        "spark.sql.files.openCostInBytes": "0",
        "parquet.block.size": "8000",
    }
    with settings(spark, small_splits_conf):
        posting_lists_df = StoredIndex.write(postings_df, output, ["instances"]).lists()
    assert_rows(
        posting_lists_df,
        [(k, len(ids), ",".join(ids), 2 * len(ids)) for k, ids in expected.items()],
    )


def test_stored_posting_counts_support_column_pruning(spark, source, capsys):
    posting_counts = PostingCounts.of(read_lines(spark, source)).stored()
    posting_counts.postings().select("object_type").explain("formatted")
    assert "ReadSchema: struct<object_type:string>" in capsys.readouterr().out


def test_build_writes_nothing_when_validation_fails(spark, tmp_path, source, output):
    error_cases = {
        "no input": lambda: build(spark, f"{source}/*.missing", output),
        "must be a number, not 'high'": lambda: build(spark, source, output, "high"),
        "must be a number, not 'nan'": lambda: build(spark, source, output, "nan"),
        "would replace the input": lambda: build(spark, source, str(tmp_path)),
        r"a\.jsonl has a line of class wrong_shape": lambda: build(
            spark, source, output, strict=True
        ),
    }
    for message, run_build in error_cases.items():
        with pytest.raises(BuildError, match=message):
            run_build()
    assert [path.name for path in tmp_path.iterdir()] == ["input"]


def test_build_rejects_input_glob_overlapping_output(spark, tmp_path, source):
    for pattern in (f"{tmp_path}/*/a.jsonl", f"{tmp_path}/in*", source):
        with pytest.raises(BuildError, match="would replace the input"):
            build(spark, pattern, source)
    assert (tmp_path / "input" / "a.jsonl").exists()


def test_build_table_counts_instances_and_overwrites_existing_output(
    spark, source, output
):
    unfiltered_rows = [
        ("car", "d1", 2),
        ("car", "d2", 1),
        ("cat", "d4", 1),
        ("dog", "d3", 1),
    ]
    assert_rows(
        build_table(spark, source, output), [*unfiltered_rows, ("door", "d2", 1)]
    )
    assert_rows(
        spark.read.parquet(f"{output}_quarantine").select("raw_line"), [("[1]",)]
    )

    build_table(spark, source, output, 0.75)
    assert_rows(
        spark.read.parquet(output), [("car", "d1", 2, 1.75), ("door", "d2", 1, 1.0)]
    )
    assert spark.read.parquet(f"{output}_quarantine").count() == 2


@pytest.mark.parametrize("with_stats", [False, True])
def test_unsafe_values_do_not_corrupt_safe_postings(
    spark, tmp_path, output, with_stats
):
    safe = {("door", "d1"), ("door", "d9"), ("box, large", "\N{BICYCLE} x")}
    unsafe = {
        (" door", "d2"),
        ("door", "d\t3"),
        ("x\ndoor", "d4"),
        ("door", "a,b"),
        ("#7", ""),
    }
    unsafe |= {
        ("door", document_id)
        for document_id in ("", " a", "#", 'd"5', "d\\6", "d\x007", "d\n8")
    }
    source = tmp_path / "lines.jsonl"
    source.write_text(
        "\n".join(
            make_json_record(document_id, (object_type, 1))
            for object_type, document_id in safe | unsafe
        )
    )

    def load_postings():
        return set(open_index(spark, output).postings().drop("index_file").collect())

    build(spark, str(source), output, with_stats=with_stats)
    assert load_postings() >= safe
    assert len(read_output_lines(output)) == 5

    build(spark, str(source), output, with_stats=with_stats, safe_only=True)
    assert load_postings() == safe
    assert_rows(
        spark.read.parquet(f"{output}_unsafe").select("object_type", "document_id"),
        unsafe,
    )


def test_type_with_leading_bom_round_trips_on_first_line(spark, output):
    posting = ("\N{BYTE ORDER MARK}door", "d1")
    write_index(
        create_dataframe(spark, "object_type string, documents string", [posting]),
        output,
    )
    assert_rows(open_index(spark, output).postings().drop("index_file"), [posting])


def test_line_ids_increase_monotonically_across_file_splits(spark, tmp_path):
    for name, num_lines in (("long", 3000), ("short", 700)):
        (tmp_path / name).write_text("\n".join(map(str, range(num_lines))))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = sorted(read_lines(spark, str(tmp_path)).collect())
    line_numbers = [int(row.raw_line) for row in rows if row.file_name.endswith("long")]
    assert line_numbers == list(range(3000))


@pytest.mark.parametrize(
    ("command", "form"),
    [("build", "text"), ("build-table", "table"), ("watch", "watched")],
)
def test_search_results_match_across_index_formats(
    spark, tmp_path, source, output, capsys, command, form
):
    def run_search(*args):
        assert main(["search", output, "--format", form, *args]) == 0
        return [
            line.replace("\t", "|") for line in capsys.readouterr().out.splitlines()[1:]
        ]

    assert main([command, source, output]) == 0
    assert run_search("--search", "car", "--or", "dog") == ["d1", "d2"]
    assert run_search("--and", "car", "door") == ["d2"]
    assert run_search("--or", "car", "dog", "--not", "door") == ["d1", "d3"]
    assert run_search("--stats") == [
        "car|2|1|4",
        "cat|1|2|4",
        "dog|1|3|4",
        "door|1|4|4",
    ]

    script = tmp_path / "script.txt"
    script.write_text("LIST\n\nnot - car,cat\nsearch\nsearch cow\nquit\nsearch car\n")
    list_output = [
        f"1|{n}|{object_type}||4|"
        for n, object_type in enumerate(["car", "cat", "dog", "door"], 1)
    ]
    assert run_search("--script", str(script)) == [
        *list_output,
        "3|1|d3||1|",
        "4|0||||",
        "5|0|||0|",
    ]


def test_cli_rejects_incompatible_options(spark, source, capsys):
    assert main(["search", source, "--and", "car", "--not", "door"]) == 1
    assert "--not goes with --or" in capsys.readouterr().err
    assert main(["search", source, "--format", "words", "--stats"]) == 1
    assert "need an index of objects" in capsys.readouterr().err


@pytest.mark.parametrize("options", [[], ["--search", ""], ["--not", ""]])
def test_cli_rejects_empty_search(spark, source, capsys, options):
    assert main(["search", source, *options]) == 1
    assert "nothing to search for" in capsys.readouterr().err


def test_cli_reports_missing_index(spark, output, capsys):
    assert main(["search", output, "--stats"]) == 1
    assert "does not exist" in capsys.readouterr().err


def test_cli_runs_named_query(spark, empty_dir, output):
    assert main(["query", "build_report", empty_dir, "--output", output]) == 0
    assert_rows(spark.read.parquet(output), [(0, 0, 0, 0)])
