"""Tests for language identification, using synthetic languages with different alphabets."""

from random import Random

import numpy as np
import pytest

from clipdex.llm.language_id import (
    UNDETERMINED,
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
    make_codewords,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows

LETTERS = {
    f"l{n:02}": "".join(Random(n).sample("abcdefghijklmnoäöжя映", 9)) for n in range(12)
}


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (n, generate_text(n, 60, LETTERS[lang]), lang)
        for lang in LETTERS
        for n in range(40)
    ]
    invalid_rows = [(0, None, "l00"), (0, "zzz", None)]
    docs_df = with_clashing_columns(
        make_documents_df(spark, labelled_rows + labelled_rows[:9] + invalid_rows)
    )
    return fit_language_model(docs_df, rows_per_language=25)


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 50])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(languages):
    codewords = make_codewords(languages)
    distances = (codewords[:, None] != codewords).mean(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() > 0.25
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = make_codewords(4)
    unweighted_model = LanguageModel(
        tuple("abcd"), codewords, None, np.ones(codewords.shape)
    )
    for error_mask in np.eye(7):
        assert (
            unweighted_model.decode(3 * codewords[2] * (1 - 2 * error_mask)).argmax()
            == 2
        )

    unreliable_bits = np.flatnonzero(codewords[0] != codewords[1])[:3]
    margins = 3 * codewords[0]
    reliability = np.ones(codewords.shape)
    margins[unreliable_bits] *= -1
    reliability[0, unreliable_bits] = 0.01
    assert unweighted_model.decode(margins).argmax() == 1
    assert (
        LanguageModel(tuple("abcd"), codewords, None, reliability)
        .decode(margins)
        .argmax()
        == 0
    )


def test_identifies_held_out_texts(spark, model):
    rows = [
        (lang, generate_text(1000 + n, 15, LETTERS[lang]))
        for lang in LETTERS
        for n in range(20)
    ]
    docs_df = make_documents_df(
        spark, [(n, text, "misleading") for n, (_, text) in enumerate(rows)]
    )
    predictions = sorted(identify_languages(docs_df, model).collect())
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in rows]
    assert all(row.score > 0.9 and not row.ambiguous for row in predictions)


def test_prediction_does_not_truncate_long_text(model):
    text = f"{generate_text(0, 20_000, LETTERS['l03'])} {generate_text(1, 200_000, LETTERS['l07'])}"
    assert model.predict(text, min_odds=2)[0] == "l07"


def test_filters_out_non_alphabetic_and_ambiguous_texts(spark):
    labelled_rows = [(0, "aaa aaa", "a"), (1, "bbb bbb", "b")]
    two_language_model = fit_language_model(make_documents_df(spark, labelled_rows))
    texts = ["aaa", "bbb", "bbb", "aaa bbb", "zzz", "12 !", "", None]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    filtered_df = filter_identified_documents(docs_df, two_language_model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df.select("text"), [("aaa",), ("bbb",), ("bbb",)])


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = sorted(
        identify_languages(
            make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), model
        ).collect()
    )
    for text, row in zip(EDGE_CASE_TEXTS, predictions, strict=True):
        has_letter = any(character.isalpha() for character in text or "")
        assert row.lang_pred in (LETTERS if has_letter else [UNDETERMINED])
        assert 0 <= row.score <= 1


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, (UNDETERMINED, 0.0)), ("en", ("en", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, lang, expected):
    docs_df = make_documents_df(spark, [(1, "some words", lang)])
    predictions_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert_rows(predictions_df.select("lang_pred", "score"), [expected])


def test_duplicates_do_not_skew_training_sample(spark):
    rows = [
        (n, generate_text(n, 60, LETTERS[lang]), lang)
        for lang in ("l00", "l01")
        for n in range(10)
    ]
    baseline_model, model_with_duplicates = (
        fit_language_model(
            make_documents_df(spark, rows + rows[:1] * num_duplicates),
            rows_per_language=20,
        )
        for num_duplicates in (0, 5000)
    )
    assert np.array_equal(model_with_duplicates.classifiers, baseline_model.classifiers)


def test_training_skips_languages_without_alphabetic_text(spark):
    rows = [
        (0, "aaa", "a"),
        (1, "bbb", "b"),
        (2, None, "c"),
        (3, "", "d"),
        (4, "12 !", "e"),
    ]
    assert fit_language_model(make_documents_df(spark, rows)).languages == ("a", "b")
