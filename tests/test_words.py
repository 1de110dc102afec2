"""Test word counts, positions and posting lists against plain Python results on synthetic texts."""

from collections import Counter, defaultdict

import pytest

from clipdex.cli import main
from clipdex.jobs.word_index import WordIndex, index_texts
from clipdex.learning.related_words import build_word_vectors
from clipdex.operators.words import (
    build_word_blocks,
    count_words,
    build_word_posting_lists,
    extract_word_positions,
)
from clipdex.sources.text_files import read_numbered_lines
from tests.support import (
    assert_rows,
    get_scanned_buckets,
    create_dataframe,
    collect_sorted_rows,
    settings,
)

# Covers shared prefixes and suffixes, multibyte characters, and sparse IDs.
TEXTS = {
    -(2**40): "a",
    -1: "a aa a aaa aa ab b ba a",
    9: "\N{CYRILLIC SMALL LETTER ZHE} 映 a 映 映映",
    10: "a " * 30_000 + "b",
    2**20 - 1: "b a",
    2**20: "a",
    2**62: "a 7",
    3: "",
    4: None,
}
WORDS = {text_id: (text or "").split() for text_id, text in TEXTS.items()}


@pytest.fixture
def texts(spark):
    return create_dataframe(spark, "text_id bigint, text string", TEXTS.items())


def test_counts_words_per_text(texts):
    expected = [
        (text_id, word, count, len(words), word == min(words))
        for text_id, words in WORDS.items()
        for word, count in Counter(words).items()
    ]
    assert_rows(count_words(texts, "text", "text_id"), expected)


def test_word_positions_are_one_based_and_sorted(texts):
    positions_by_key = defaultdict(list)
    for text_id, words in WORDS.items():
        for position, word in enumerate(words, 1):
            positions_by_key[text_id, word].append(position)
    expected = [(*key, positions) for key, positions in positions_by_key.items()]
    assert_rows(extract_word_positions(texts, "text", "text_id"), expected)


def test_posting_lists_are_sorted_numerically_across_blocks(as_if_large, texts):
    ids_by_word = defaultdict(list)
    for text_id in sorted(WORDS):
        for word in set(WORDS[text_id]):
            ids_by_word[word].append(str(text_id))
    blocks_df = build_word_blocks(texts, "text", "text_id", block_texts=1)
    assert blocks_df.filter("word = 'a'").count() >= 5
    expected = [(word, len(ids), ",".join(ids)) for word, ids in ids_by_word.items()]
    assert_rows(build_word_posting_lists(blocks_df), expected)


@pytest.mark.parametrize("step", [1, 2**40])
def test_stop_word_block_size_is_bounded_for_dense_and_sparse_ids(spark, step):
    texts_df = create_dataframe(
        spark, "text_id bigint, text string", [(n * step, "the") for n in range(400)]
    )
    blocks_df = build_word_blocks(
        texts_df.coalesce(1), "text", "text_id", block_texts=50
    )
    assert [len(row.ids) for row in blocks_df.collect()] == [50] * 8


def test_lines_are_numbered_per_file_across_partitions(spark, tmp_path):
    lines = [f"{n}" * (n % 3) for n in range(3000)]
    files = {"a b+c%.txt": lines, "short": lines[:700]}
    for name, content in files.items():
        (tmp_path / name).write_text("\n".join(content) + "\n")
    expected = [
        (name, *line)
        for name, content in files.items()
        for line in enumerate(content, 1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_rows(read_numbered_lines(spark, str(tmp_path)), expected)


def test_stored_index_is_searchable_after_source_is_deleted(spark, tmp_path, capsys):
    source_path = tmp_path / "notes.txt"
    index_path = str(tmp_path / "index")
    source_path.write_text(
        "Red fox, red hen\n\n?!\nred DOG\nfox\n" + " ".join(map(str, range(99)))
    )
    assert main(["build-words", str(source_path), index_path]) == 0
    source_path.unlink()

    index = WordIndex(spark, index_path)
    assert_rows(index.lookup("RED"), [("notes.txt", 1, 2), ("notes.txt", 4, 1)])
    assert len(get_scanned_buckets(index.lookup("RED"))) == 1
    queries = [
        (1, "fox red fox", "hen"),
        (2, None, "red"),
        (3, "Fox!", None),
        (4, "fox cow", "fox"),
    ]
    expected_hits = {
        (1, "and"): [1],
        (1, "or"): [1, 4, 5],
        (1, "not"): [4, 5],
        (2, "not"): [5, 6],
        **{(3, mode): [1, 5] for mode in ("search", "and", "or", "not")},
        (4, "or"): [1, 5],
    }
    result_df = index.search(create_dataframe(spark, "word_queries", queries))
    assert_rows(
        result_df,
        [
            (*key, "notes.txt", line)
            for key, lines in expected_hits.items()
            for line in lines
        ],
    )
    result_df.explain("formatted")
    assert "In(word, [" in capsys.readouterr().out

    assert (
        main(["search", index_path, "--format", "words", "--or", "red", "--not", "hen"])
        == 0
    )
    assert capsys.readouterr().out.splitlines() == [
        "file_name\tline_no",
        "notes.txt\t4",
    ]


def test_stored_block_index_supports_search_and_overwrite(spark, texts, tmp_path):
    queries_df = create_dataframe(spark, "word_queries", [(1, "b a", None)])
    index_texts(texts, "text", "text_id", str(tmp_path))
    result_df = WordIndex(spark, str(tmp_path)).search(queries_df, ["and"])
    assert_rows(result_df, [(1, "and", text_id) for text_id in (-1, 10, 2**20 - 1)])
    index_texts(texts.limit(0), "text", "text_id", str(tmp_path))
    assert_rows(WordIndex(spark, str(tmp_path)).search(queries_df), [])


def test_word_vectors_filter_neighbours_by_cooccurrence_count_and_lift(spark):
    bodies = ["a b c d e", "x x y", "e a", "solo"] * 3 + ["a y"]
    cooccurrences = Counter(
        (word, neighbour)
        for words in map(str.split, bodies)
        for word_pos, word in enumerate(words)
        for neighbour_pos, neighbour in enumerate(words)
        if 0 < abs(word_pos - neighbour_pos) <= 2
    )
    totals = Counter(word for word, _ in cooccurrences.elements())
    expected = [
        (word, neighbour)
        for (word, neighbour), count in cooccurrences.items()
        if count >= 3 and count * totals.total() >= 2 * totals[word] * totals[neighbour]
    ]
    vectors_df = build_word_vectors(
        create_dataframe(spark, "body string", zip(bodies)), "body", window=2
    )
    assert ("x", "x") in expected
    assert collect_sorted_rows(vectors_df.drop("weight")) == sorted(expected)
