"""Tests that cached token counts match the tokenizer libraries and avoid redundant work."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clipdex.llm.inputs import tokenizer_file
from clipdex.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, count_shuffled_rows


def reference_token_counts(tokenizer_name, texts):
    texts = [text or "" for text in texts]
    if tokenizer_name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(tokenizer_file(tokenizer_name)).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, as_if_large, tmp_path, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 40_000)]),
        (3, "one"),
        (None, "two words"),
    ]
    counter = TokenCounter(tokenizer_file(name))
    assert counter.ignores_spacing == (name == "word_bpe_49k.json")
    counts = reference_token_counts(name, [text for _, text in rows])
    assert_rows(
        count_tokens(
            with_clashing_columns(make_documents_df(spark, rows)),
            counter,
            str(tmp_path),
        ),
        [
            (doc_id, len((text or "").encode()), count)
            for (doc_id, text), count in zip(rows, counts)
        ],
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    word_bpe_path, piece_bpe_path = map(
        tokenizer_file, ("word_bpe_49k.json", "piece_bpe_32k.model")
    )

    def get_counts_and_cache_size(counter, *texts):
        counts_df = count_tokens(
            make_documents_df(spark, enumerate(texts)), counter, str(tmp_path)
        )
        return [row.n_tokens for row in sorted(counts_df.collect())], get_cache_size()

    def get_cache_size():
        return spark.read.parquet(str(tmp_path)).count()

    assert get_counts_and_cache_size(
        TokenCounter(word_bpe_path), "a b", " a\n\tb ", "a b", "c"
    ) == ([2, 2, 2, 1], 2)
    assert get_counts_and_cache_size(TokenCounter(word_bpe_path), "c", "d e f") == (
        [1, 3],
        3,
    )
    assert get_counts_and_cache_size(TokenCounter(piece_bpe_path), "c") == ([1], 4)

    cache_only_counter = TokenCounter(word_bpe_path)
    cache_only_counter.count = None
    assert get_counts_and_cache_size(cache_only_counter, "d e  f", "a b") == ([3, 2], 4)


def test_cache_hits_are_not_shuffled(spark, as_if_large, tmp_path):
    counter = TokenCounter(tokenizer_file("piece_bpe_32k.model"))
    cached_texts = [generate_text(seed, 5) for seed in range(1000)]

    def measure_shuffle(texts):
        docs_df = make_documents_df(spark, enumerate(texts))
        return count_shuffled_rows(
            spark, lambda: count_tokens(docs_df, counter, str(tmp_path))
        )

    measure_shuffle(cached_texts)
    warm_cache_baseline = measure_shuffle(cached_texts)
    assert measure_shuffle([*cached_texts, "a new text"]) - warm_cache_baseline < 50
