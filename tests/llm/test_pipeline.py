"""End-to-end pipeline tests on a synthetic corpus with injected duplicates and edge cases."""

from collections import Counter

from pyspark.sql.functions import concat, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from clipdex.llm.inputs import tokenizer_file
from clipdex.llm.queries import PIECE_MODEL
from clipdex.sources.workspace import save_step
from tests.llm.support import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_rows

LETTERS = {"aa": "abcdefg", "bb": "tuvwxyz"}


def clean_document(doc_id):
    lang = "aa" if doc_id % 2 else "bb"
    return (
        doc_id,
        generate_text(doc_id, 150, LETTERS[lang]),
        lang,
        ("x", "y", None)[doc_id % 3],
    )


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        *map(clean_document, range(60)),
        (None, generate_text(99, 150, LETTERS["aa"]), None, "x"),
    ]
    duplicate_rows = [
        clean_rows[0],
        (100, *clean_rows[1][1:]),
        (101, f"{clean_rows[2][1]} wuvu", "bb", "y"),
    ]
    invalid_rows = [
        (200, None, "aa", "x"),
        (201, "", None, None),
        (202, "12 + 34", "bb", "y"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, clean_rows + duplicate_rows + invalid_rows)
    )
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(save_step(stage(spark, results[-1], "")))
    _, identified_df, deduplicated_df, mixed_df, encoded_df = results

    columns = ["doc_id", "text", "lang", "source"]
    assert (
        identified_df.dtypes
        == deduplicated_df.dtypes
        == mixed_df.dtypes
        == docs_df.dtypes
    )
    assert_rows(identified_df.select(columns), clean_rows + duplicate_rows)
    assert_rows(deduplicated_df.select(columns), clean_rows)

    sample_counts = Counter(map(tuple, mixed_df.select(columns).collect()))
    source_counts = Counter(row[3] for row in sample_counts.elements())
    assert set(sample_counts) < set(clean_rows) and max(sample_counts.values()) == 2
    assert (
        source_counts["x"] == 42
        and source_counts["y"] in (33, 34)
        and source_counts[None] in (16, 17)
    )

    tokenizer = SentencePieceProcessor(tokenizer_file(PIECE_MODEL))
    decoded_counts = Counter(
        (row.doc_id, tokenizer.decode(row.ids)) for row in encoded_df.collect()
    )
    assert decoded_counts == {
        row[:2]: 2 * count for row, count in sample_counts.items()
    }


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_corpus(tmp_path)), [])


def test_invalid_utf8_bytes_are_read_as_replacement_characters(spark):
    docs_df = make_documents_df(spark, map(clean_document, range(6)))
    docs_df = docs_df.withColumn("text", concat("text", lit(b"\xff").cast("string")))
    assert corpus_pipeline.filter_languages(spark, docs_df, "").count() == 6
    assert (
        corpus_pipeline.encode(spark, docs_df, "").filter("NOT round_trips").count()
        == 0
    )
