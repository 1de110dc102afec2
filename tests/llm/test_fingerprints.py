"""Tests comparing scaled sketches with the exact shingle sets of synthetic texts."""

import pytest
from pyspark.sql.functions import col, lit, size

from clipdex.llm import fingerprints
from clipdex.llm.fingerprints import (
    estimate_containment,
    sketch_to_hex,
    merge,
    estimate_jaccard,
    sketch,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, create_dataframe


def pair_columns():
    return col("one"), col("other")


def sketch_pairs(spark, pairs, **options):
    pairs_df = create_dataframe(spark, "one string, other string", pairs)
    return pairs_df.select(
        *(sketch(col(name), **options).alias(name) for name in pairs_df.columns)
    )


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def test_scale_one_gives_exact_jaccard_and_containment(spark):
    left = f"{generate_text(1, 40)} {generate_text(2, 60)}"
    right = f"{generate_text(2, 60).upper()}\n{generate_text(3, 200)}" * 2
    a, b = shingles(left), shingles(right)
    metrics_df = sketch_pairs(spark, [(left, right)], scale=1).select(
        size("other"),
        estimate_jaccard(*pair_columns()),
        estimate_containment(*pair_columns(), scale=1),
    )
    assert_rows(metrics_df, [(len(b), len(a & b) / len(a | b), len(a & b) / len(a))])


def test_detects_passage_at_end_of_100x_longer_text(spark):
    passage = generate_text(1, 1500)
    long_text = f"{generate_text(2, 150_000)} {passage}"
    pairs = [
        (passage, long_text),
        (f"{passage} {generate_text(3, 1500)}", long_text),
        (generate_text(4, 1500), long_text),
    ]
    full_match, half_match, no_match = (
        sketch_pairs(spark, pairs)
        .select(
            estimate_containment(*pair_columns()),
            estimate_jaccard(*pair_columns()),
            size("other"),
        )
        .collect()
    )
    assert full_match[:2] == (1.0, pytest.approx(0.01, abs=0.003))
    assert half_match[0] == pytest.approx(0.5, abs=0.08)
    assert no_match == (0.0, 0.0, pytest.approx(151_500 / fingerprints.SCALE, rel=0.03))


def test_merged_sketches_match_full_text_sketch_at_coarser_scales(spark):
    words = generate_text(5, 900).split()
    halves_df = sketch_pairs(spark, [(" ".join(words[:404]), " ".join(words[400:]))])
    full_text = lit(" ".join(words))
    equality_checks = [
        merge(*pair_columns(), scale) == sketch(full_text, scale=scale)
        for scale in (8, 64, 10**9)
    ]
    assert_rows(halves_df.select(equality_checks), [(True, True, True)])


def test_edge_case_texts_match_only_themselves(spark):
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    same_fingerprint = sketch_to_hex(col("one")) == sketch_to_hex(col("other"))
    actual = (
        sketch_pairs(spark, pairs)
        .select(estimate_jaccard(*pair_columns()), same_fingerprint)
        .collect()
    )
    for (left, right), row in zip(pairs, actual):
        is_same = (left or "").strip() == (right or "").strip()
        assert row == (float(is_same), is_same), (left, right)


def test_corpus_containment_uses_all_documents(spark, as_if_large):
    def make_sketches_df(*rows):
        return fingerprints.sketch_documents(
            with_clashing_columns(make_documents_df(spark, rows)), scale=1
        )

    corpus_df = make_sketches_df(
        (1, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (2, generate_text(2, 50)),
        (3, None),
    )
    concatenated_doc = (7, f"{generate_text(1, 50)} {generate_text(2, 50)}")
    probes_df = make_sketches_df(
        concatenated_doc, concatenated_doc, (8, generate_text(3, 14)), (None, "")
    )
    assert_rows(
        fingerprints.estimate_corpus_containment(probes_df, corpus_df, scale=1),
        [(7, 96, 92 / 96), (8, 10, 0.0), (None, 0, None)],
    )
    assert_rows(
        fingerprints.estimate_corpus_containment(
            make_sketches_df(), make_sketches_df()
        ),
        [],
    )
