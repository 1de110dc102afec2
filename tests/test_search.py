"""Tests for index loading and search, using examples small enough to verify manually."""

from random import Random

import pytest

from clipdex.jobs.load import open_archive
from clipdex.operators import search
from clipdex.operators.archive import Archive, format_posting_lists
from clipdex.operators.calls import answer_calls
from clipdex.operators.packing import (
    build_document_dictionary,
    pack_postings,
    unpack_postings,
)
from clipdex.operators.spelling import find_fuzzy_matches, suggest_types
from tests.support import (
    assert_rows,
    timestamp_at,
    create_dataframe,
    collect_sorted_rows,
)

POSTINGS_SCHEMA = "object_type string, document_id string"

EXAMPLES = [
    ("search", ["dog"], [], "4"),
    ("search", ["Dog"], [], ""),
    ("and", ["car", "door"], [], "2"),
    ("and", ["car", "car"], [], "12"),
    ("and", ["car", "zzz"], [], ""),
    ("and", ["car", ""], [], ""),
    ("and", [], [], ""),
    ("or", ["car", "dog", "zzz"], [], "124"),
    ("or", [""], [], ""),
    ("or", [], [], ""),
    ("not", ["car"], ["door"], "1"),
    ("not", ["car"], ["car"], ""),
    ("not", ["car", "door"], [], "123"),
    ("not", [], ["car"], "34"),
    ("not", [], [""], "1234"),
    ("not", [], [], "1234"),
]


def load_archive(spark, *lines):
    rows = [(line_id, "f", line) for line_id, line in enumerate(lines)]
    return Archive.load(create_dataframe(spark, "index_lines", rows))


@pytest.fixture
def postings(spark):
    return load_archive(spark, "car\t1,2,2", "door\t2,3", "dog\t4").stored().postings()


def test_load_strips_lines_but_not_fields_and_keeps_last_line_per_type(spark):
    archive = load_archive(
        spark,
        "  car \td2,d1  ",
        "solo\t",
        "\td1",
        "plain",
        "a\td9",
        "a\t\tx",
        'b\td1,,"d2"\textra',
    )
    assert_rows(
        format_posting_lists(archive.lists).select(
            "object_type", "document_count", "documents"
        ),
        [("car ", 2, "d1,d2"), ("a", 0, None), ("b", 3, ',"d2",d1')],
    )


def test_individual_searches_return_expected_hits(postings):
    search_functions = {
        "search": lambda include, _: search.search_single(postings, *include),
        "and": lambda include, _: search.search_and(postings, include),
        "or": lambda include, _: search.search_or(postings, include),
        "not": lambda include, exclude: search.search_not(postings, include, exclude),
    }
    for operator, include, exclude, hits in EXAMPLES:
        assert_rows(search_functions[operator](include, exclude), hits)


def test_batch_search_returns_expected_hits(spark, postings):
    rows = [
        (query_id, None, *example[:3], None)
        for query_id, example in enumerate(EXAMPLES)
    ]
    expected = [
        (query_id, hit)
        for query_id, example in enumerate(EXAMPLES)
        for hit in example[3]
    ]
    assert_rows(
        search.batch_search(create_dataframe(spark, "saved_queries", rows), postings),
        expected,
    )


def test_deltas_are_encoded_as_base_128_varints(spark):
    numbers = [5, 6, 306, 433, 561, 2**40]
    dictionary_df = create_dataframe(
        spark, "number bigint, document_id string", [(n, str(n)) for n in numbers]
    )
    posting_rows = [("t", str(number)) for number in numbers]
    blocks_df = pack_postings(
        create_dataframe(spark, POSTINGS_SCHEMA, posting_rows), dictionary_df
    )
    assert_rows(blocks_df, [("t", 0, 5, 6, "01ac027f8001cffbffffff1f")])
    assert_rows(unpack_postings(blocks_df, dictionary_df), posting_rows)


def test_pack_unpack_round_trip(spark):
    rng = Random(2)
    posting_rows = {
        (rng.choice("aaab"), f"d{rng.randrange(900)}") for _ in range(1500)
    } | {("c", "")}
    postings_df = create_dataframe(spark, POSTINGS_SCHEMA, posting_rows)
    dictionary_df = build_document_dictionary(postings_df)
    assert_rows(
        unpack_postings(pack_postings(postings_df, dictionary_df), dictionary_df),
        posting_rows,
    )


def test_suggests_all_types_within_edit_distance_two(spark):
    rng = Random(3)

    def generate_names(count, min_length):
        alphabet = "aAb\N{BICYCLE}"
        lengths = (rng.randint(min_length, 9) for _ in range(count))
        return {"".join(rng.choices(alphabet, k=length)) for length in lengths}

    types = generate_names(300, 1)
    terms = generate_names(120, 0)
    archive = load_archive(spark, *(f"{name}\td" for name in types))
    unmatched_df = create_dataframe(
        spark, "index_file string, term string", [("f", term) for term in terms]
    )
    distances = [
        (a, b, edit_distance(a.lower(), b.lower())) for a in terms for b in types
    ]
    assert_rows(
        suggest_types(unmatched_df, archive, limit=1000).select(
            "term", "suggestion", "distance"
        ),
        [row for row in distances if row[2] <= 2],
    )


def test_fuzzy_match_allows_two_edits_anywhere_in_long_type(spark):
    def generate_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        operations = (("", 1), ("?", 1), ("?", 0))
        return {
            head + insertion + tail[num_deleted:]
            for head, tail in splits
            for insertion, num_deleted in operations
        }

    known_type = "large_yellow_fork"
    variants = {
        edit2 for edit1 in generate_edits(known_type) for edit2 in generate_edits(edit1)
    }
    matches_df = find_fuzzy_matches(
        create_dataframe(
            spark, "typed string", [(text,) for text in [*variants, f"???{known_type}"]]
        ),
        create_dataframe(spark, "known string", [(known_type,), (known_type,)]),
    )
    assert_rows(
        matches_df,
        [(text, known_type, edit_distance(text, known_type)) for text in variants],
    )


def test_search_calls_use_requested_index_file(spark, tmp_path):
    (tmp_path / "north.tsv").write_text("car\tgone\ncar\td2,d1\ndog\td2\n")
    (tmp_path / "south.tsv").write_text("car\td9\n")
    archive = open_archive(spark, f"{tmp_path}/*.tsv")
    north_file, south_file = (file for (file,) in collect_sorted_rows(archive.files))
    calls = [
        (1, north_file, timestamp_at(0), False, "car", None, None),
        (2, north_file, timestamp_at(0), True, "car", None, None),
        (3, south_file, timestamp_at(0), False, None, ["car", "dog"], None),
        (4, "west.tsv", timestamp_at(0), True, None, None, None),
    ]
    expected = [
        (1, "search", 2, 2, "d1,d2"),
        (2, "stats", 2, 2, "car: 2; dog: 1"),
        (3, "and", 1, 0, ""),
        (4, "missing_file", None, None, None),
    ]
    assert_rows(
        answer_calls(create_dataframe(spark, "search_calls", calls), archive), expected
    )


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_costs[j] + (source_char != target_char)
            costs.append(min(substitution_cost, prev_costs[j + 1] + 1, costs[-1] + 1))
    return costs[-1]
