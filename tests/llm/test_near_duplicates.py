"""Tests for near-duplicate grouping (vs. brute force on synthetic texts) and min-max hashing."""

import re
import string
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from clipdex.llm.min_max_hash import MinMaxHash
from clipdex.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER_CASE))
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_deduplicate(texts, size):
    shingle_sets = [shingles(text, size) for text in texts]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(a & b)
        if a and 100 * intersection_size >= 80 * (len(a) + len(b) - intersection_size):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build a corpus of hard cases for near-duplicate detection.

    Covers borderline duplicates, a long transitive chain, shared boilerplate, pairs exactly at
    the similarity threshold, and edge-case texts.
    """
    rng = Random(0)
    chain_words = generate_text(2, 400).split()
    threshold_words = generate_text(4, 101).split()
    long_text = generate_text(5, 30_000)
    texts = [
        *(
            apply_random_edits(generate_text(1, 100), rng, rng.randint(2, 6))
            for _ in range(120)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)),
        *(
            f"{generate_text(3, 70)} {generate_text(100 + n, rng.randint(5, 40))}"
            for n in range(80)
        ),
        *(
            " ".join(part)
            for part in (threshold_words, threshold_words[:81], threshold_words[21:])
        ),
        *(
            long_text,
            apply_random_edits(long_text, rng, 500),
            f"{generate_text(5, 15_000)} {generate_text(6, 15_000)}",
        ),
        *EDGE_CASE_TEXTS * 2,
        *("TWO words", "É é", "é é"),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "block_shingles"), [(2, 6000), (5, 500_000)])
def test_groups_match_brute_force(spark, size, block_shingles):
    texts = make_edge_case_corpus()
    docs_df = make_documents_df(spark, enumerate(texts))
    groups_df = group_near_duplicates(
        docs_df, MinMaxHash(size), block_shingles=block_shingles
    )
    assert_rows(groups_df, brute_force_deduplicate(texts, size))


def test_finds_duplicates_when_unrelated_document_is_first_in_every_bucket(
    spark, as_if_large
):
    hasher = MinMaxHash(2)
    hasher.buckets = lambda signatures: np.zeros((len(signatures), 1), np.int64)
    texts = [
        generate_text(0, 50),
        generate_text(1, 50),
        generate_text(2, 50),
        generate_text(1, 52),
        generate_text(2, 48),
        generate_text(3, 9),
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)), hasher, block_shingles=600
    )
    assert_rows(groups_df, brute_force_deduplicate(texts, 2))


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(0, 200)
    expected = [
        (1, text),
        (4, generate_text(1, 200)),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    duplicates = [
        (2, text.upper()),
        (3, f"{text} more"),
        (3, f"{text} more"),
        expected[1],
        expected[2],
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, expected + duplicates))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    texts = pa.array(["a b c d", "c d e"])
    estimates = []
    for seed in range(4000):
        hasher = MinMaxHash(shingle_words=1, bands=2, band_size=4, seed=seed)
        left_signature, right_signature = map(
            hasher.signature, hasher.shingle_sets(texts)
        )
        estimates.append(np.mean(left_signature == right_signature))
    assert np.mean(estimates) == pytest.approx(0.4, abs=0.01)
    assert np.var(estimates) < 0.85 * (0.4 * 0.6 / 8)
