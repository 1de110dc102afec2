"""Test named queries on small synthetic inputs against hand-calculated results."""

from datetime import date
from math import inf, log

import pytest

from clipdex.plans import archive, detections, learning, lines, words
from tests.support import assert_rows, timestamp_at, make_json_record, write_tables

SECONDS_PER_DAY = 86400


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def make_detection_rows(*rows):
    """Build detection rows from (document, type, confidence=1.0, seen_seconds=0) tuples."""
    padded_rows = ((*row, *(1.0, 0)[len(row) - 2 :]) for row in rows)
    return [
        (row_id, "f", *row, timestamp_at(seen_seconds), timestamp_at(0))
        for row_id, (*row, seen_seconds) in enumerate(padded_rows)
    ]


def add_row_ids(*rows):
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def make_note_rows(*bodies):
    return add_row_ids(*((None, timestamp_at(0), body) for body in bodies))


def test_feed_health(run):
    valid_line = make_json_record("d", ("car", 1))
    lines_by_day = [
        [valid_line, valid_line + " ", None, "{", "[]"],
        [valid_line, make_json_record("person", ("car", None)), "[]"],
    ]
    rows = [
        ("f", "file", 1, timestamp_at(day * SECONDS_PER_DAY), text)
        for day in (0, 1)
        for text in lines_by_day[day]
    ]
    assert_rows(
        run(lines.feed_health, detection_lines=add_row_ids(*rows)),
        [
            ("f", date(2025, 3, 9), 5, 1, 1, 1, 0, 0, 0),
            ("f", date(2025, 3, 10), 3, 0, 0, 1, 1, 1, 1),
        ],
    )


def test_index_diff(run):
    runs = [(1, "d", "car dog"), (2, "d", "cow"), (3, "d", "car cat"), (1, "e", "car")]
    runs += [
        (2, "e", ""),
        (1, "unknown", "car"),
        (2, "unknown", "dog"),
        (5, "once", "car"),
    ]
    rows = [
        (
            "f",
            "file",
            run_number,
            timestamp_at(0),
            make_json_record(
                document_id, *((object_type, 1) for object_type in object_types.split())
            ),
        )
        for run_number, document_id, object_types in runs
    ]
    assert_rows(
        run(lines.index_diff, detection_lines=add_row_ids(*rows)),
        [
            ("d", "dog", "lost", 1, 3),
            ("d", "cat", "gained", 1, 3),
            ("e", "car", "lost", 1, 2),
        ],
    )


def test_index_file_audit(run):
    content = ["car\tb,a,c", None, " ", "no tab", "dog\ta,a", "car\ta", "car\ta,d"]
    rows = add_row_ids(*(("a", line) for line in content), ("b", "car\tz"))
    assert_rows(
        run(archive.index_file_audit, index_lines=rows),
        [("a", 7, 2, 1, 2, 2, 2), ("b", 1, 0, 0, 0, 0, 0)],
    )


def test_merge_stats_files(run):
    rows = add_row_ids(
        ("a", "object_type,documents,avg_confidence,total_instances"),
        ("a", "car,replaced,0.0,100"),
        ("a", 'car,"d1,d2",0.5,3'),
        ("b", 'car,"d2,d3",1e0,1'),
        ("b", 'car,"cut off'),
        ("b", r'"say \"hi\", twice",,Infinity,2'),
    )
    assert_rows(
        run(archive.merge_stats_files, stats_lines=rows),
        [("car", 2, 3, 4, 0.625), ('say "hi", twice', 1, 0, 2, inf)],
    )


def test_threshold_search(run):
    rows = make_detection_rows(
        ("a", "car", 0.5), ("a", "dog", 0.4), ("b", "car", None), ("c", "dog", 0.9)
    )
    queries = add_row_ids(
        (None, "not", ["car"], ["dog"], 0.5),
        (None, "not", ["car"], ["dog"], None),
        (None, "not", [], ["car"], 0.6),
        (None, "and", ["car", "dog"], None, 0.4),
    )
    result_df = run(detections.threshold_search, detections=rows, saved_queries=queries)
    assert_rows(result_df, [(0, "a"), (1, "b"), (2, "c"), (3, "a")])


def test_ranked_search(run):
    rows = make_detection_rows(
        *[("a", "car")] * 2, ("b", "car"), ("b", "dog"), ("c", "cat"), ("d", "cat")
    )
    queries = add_row_ids(
        (None, "or", ["car", "dog"], None, None), (None, "not", [], ["car"], None)
    )
    assert_rows(
        run(
            detections.ranked_search, detections=rows + rows[:1], saved_queries=queries
        ),
        [
            (0, 1, "b", log(2) + log(4)),
            (0, 2, "a", (1 + log(2)) * log(2)),
            (1, 1, "c", 0.0),
            (1, 2, "d", 0.0),
        ],
    )


def test_ranked_word_search(run):
    notes = make_note_rows("fox fox hen", "Fox", "fox dog", "cow cow", "?")
    result_df = run(
        words.ranked_word_search, clip_notes=notes, word_queries=[(7, "FOX fox", "dog")]
    )
    idf = log(1 + 1.5 / 3.5)
    assert_rows(result_df, [(7, 1, 1, idf * 2.2 / 1.75), (7, 2, 0, idf * 4.4 / 3.65)])


def test_phrase_search(run):
    notes = make_note_rows("go, Go go! stop", "stop go", "go on go")
    queries = [(1, "go go", "stop"), (2, "go stop", None), (3, "?", None)]
    result_df = run(words.phrase_search, clip_notes=notes, word_queries=queries)
    assert_rows(result_df, [(1, 0, 2, 1), (2, 0, 1, 3)])


def test_and_search_in_time(run):
    vehicles = [("a", "vehicle", 1.0, second) for second in (120, 100)]
    persons = [("a", "person", 1.0, second) for second in (39, 40, 110, 150)]
    rows = make_detection_rows(*vehicles, *persons, ("b", "person", 1.0, 100))
    assert_rows(
        run(detections.and_search_in_time, detections=rows),
        [(3, "a", 1, 60_000_000), (4, "a", 0, 10_000_000), (5, "a", 0, -30_000_000)],
    )


def test_similar_documents(run):
    types_by_document = {"a": "xy", "b": "xy", "c": "xyz", "d": "z", "e": "x"}
    rows = make_detection_rows(
        *(
            (document_id, object_type)
            for document_id, object_types in types_by_document.items()
            for object_type in object_types
        )
    )
    expected_neighbours = {
        "a": [("b", 1.0), ("c", 2 / 3), ("e", 0.5)],
        "b": [("a", 1.0), ("c", 2 / 3), ("e", 0.5)],
        "c": [("a", 2 / 3), ("b", 2 / 3)],
        "e": [("a", 0.5), ("b", 0.5)],
    }
    assert_rows(
        run(detections.similar_documents, detections=rows),
        [
            ("f", document_id, rank, *hit)
            for document_id, hits in expected_neighbours.items()
            for rank, hit in enumerate(hits, 1)
        ],
    )


def test_confidence_calibration(run):
    rows = make_detection_rows(
        *(("a", "car", score) for score in (0.0, 0.31, 0.52, 0.53, 1.0, 1.5))
    )
    labels = [
        (4, False),
        *enumerate([False, True, False, False, True, True]),
        (1, None),
    ]
    reviews = add_row_ids(*((*label, timestamp_at(0)) for label in labels))
    assert_rows(
        run(
            learning.confidence_calibration, detections=rows, detection_reviews=reviews
        ),
        [
            ("f", 0, 1, 0, 0.0),
            ("f", 6, 1, 1, 1 / 3),
            ("f", 10, 2, 0, 1 / 3),
            ("f", 19, 1, 1, 1.0),
        ],
    )


def test_learned_type_thresholds(run):
    groups = [("car", 0.9, True, 18), ("car", 0.7, False, 2), ("car", 0.6, False, 1)]
    groups += [("dog", 0.65, True, 10), ("cat", 0.1, False, 1)]
    samples = [group[:3] for group in groups for _ in range(group[3])]
    rows = make_detection_rows(
        *((f"clip-{score}", object_type, score) for object_type, score, _ in samples)
    )
    reviews = [
        (row_id, row_id, label, timestamp_at(0))
        for row_id, (_, _, label) in enumerate(samples)
    ]
    assert_rows(
        run(
            learning.learned_type_thresholds, detections=rows, detection_reviews=reviews
        ),
        [
            ("car", 0.7, "type", 2),
            ("dog", 0.6, "overall", 1),
            ("cat", 0.6, "overall", 0),
        ],
    )


def test_learned_result_ranking_returns_hits_for_every_operator(run):
    rows = make_detection_rows(
        ("a", "car"), ("a", "dog"), ("b", "car"), ("c", "dog"), ("d", "cat")
    )
    queries = add_row_ids(
        (None, "and", ["car", "dog"], None, None),
        (None, "or", ["car", "cat"], None, None),
        (None, "not", ["car", "cat"], ["dog"], None),
        (None, "not", None, ["car"], None),
    )
    result_df = run(
        learning.learned_result_ranking, detections=rows, saved_queries=queries
    )
    expected = [
        (query_id, document_id)
        for query_id, hits in enumerate(["a", "abd", "bd", "cd"])
        for document_id in hits
    ]
    assert_rows(result_df.select("query_id", "document_id"), expected)
