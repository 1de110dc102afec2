"""Tests for the production queries on sample tables, tables with nulls, and empty tables."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clipdex.llm import queries, sql
from tests.llm.support import write_corpus
from tests.llm.test_token_counts import reference_token_counts
from tests.support import assert_matches_sql, assert_rows, get_sample_data_dir


def read_sample_rows(table_name, scale):
    return pq.read_table(
        f"{get_sample_data_dir(scale)}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="module")
def docs():
    """Return the sample documents by ID, with nulls injected into text, lang and source."""
    rows = read_sample_rows("documents", "sf0.01")
    for step, column in ((53, "text"), (47, "lang"), (43, "source")):
        for row in rows[5::step]:
            row[column] = None
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, docs):
    pages = read_sample_rows("pages", "sf0.001")
    duplicate_pages = [
        (900 + n, None, html) for n, html in enumerate([None, "", pages[3]["html"]] * 2)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[tuple(row.values())[:4] for row in docs.values()],
        embeddings=[
            tuple(row.values())[:2] for row in read_sample_rows("embeddings", "sf0.01")
        ],
        pages=[tuple(row.values()) for row in pages] + duplicate_pages,
    )


def test_neighbours_match_brute_force(spark, data_dir):
    result_df = queries.embedding_neighbours(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql.EMBEDDING_NEIGHBOURS)


def test_near_duplicates_match_brute_force(spark, data_dir):
    result_df = queries.near_duplicate_documents(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql.NEAR_DUPLICATE_DOCUMENTS)


def test_archived_pages_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), data_dir, sql.ARCHIVED_PAGES
    )


def test_token_counts_match_reference_tokenizer(spark, data_dir, docs):
    texts = [row["text"] or "" for row in docs.values()]
    counts = reference_token_counts(queries.COUNTING_TOKENIZER, texts)
    assert_rows(
        queries.document_token_counts(spark, data_dir),
        [
            (n, len(text.encode()), c, c > 2048)
            for n, text, c in zip(docs, texts, counts)
        ],
    )


def test_shard_manifest_covers_every_document(spark, data_dir, docs):
    manifest = queries.document_shards(spark, data_dir).collect()
    contents = {doc_id: (row["text"] or "").encode() for doc_id, row in docs.items()}
    expected = [
        (n, len(data) + 8, zlib.crc32(data), "rows") for n, data in contents.items()
    ]
    assert sorted(row[:4] for row in manifest) == sorted(expected)
    assert set(Counter(row.shard for row in manifest).values()) == {41, 42}


def test_language_id_accuracy_on_held_out_documents(spark, data_dir, docs):
    predictions = queries.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    held_out = [(row, docs[row.doc_id]) for row in predictions if row.held_out]
    is_correct = [
        row.lang_pred == doc["lang"]
        for row, doc in held_out
        if doc["lang"] and doc["text"]
    ]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.99 * len(is_correct)


def test_source_mix_meets_targets_within_tolerance(spark, data_dir, docs):
    report = queries.source_mix(spark, data_dir).collect()
    sampled_words, targets = Counter(), {}
    for row in report:
        source = docs[row.doc_id]["source"]
        sampled_words[source] += row.taken
        targets[source] = row.target
        assert row.taken <= 2 * row.size and row.target <= 2 * row.source_size
    max_doc_size = max(row.size for row in report)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in report))
    assert all(
        abs(sampled_words[source] - target) <= max_doc_size
        for source, target in targets.items()
    )


def test_every_segmentation_round_trips(spark, data_dir, docs):
    result_df = queries.document_segmentations(spark, data_dir)
    sample_indices = {
        doc_id: range(2 if row["text"] else 1) for doc_id, row in docs.items()
    }
    expected = [(doc_id, n, True) for doc_id in docs for n in sample_indices[doc_id]]
    assert_rows(result_df.select("doc_id", "sample", "round_trips"), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_neighbours,
        queries.document_token_counts,
        queries.near_duplicate_documents,
        queries.document_shards,
        queries.document_languages,
        queries.archived_pages,
        queries.document_segmentations,
        queries.source_mix,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert_rows(query(spark, write_corpus(tmp_path)), [])
