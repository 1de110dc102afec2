"""Tests for segmentation sampling (vs. exhaustive enumeration) and exact round trips."""

import math
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from clipdex.llm import piece_lattice
from clipdex.llm.inputs import tokenizer_file
from clipdex.llm.piece_lattice import SegmentationLattice
from clipdex.llm.piece_vocabulary import PieceVocabulary
from clipdex.llm.pieces import decode_pieces, sample_segmentations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, create_dataframe, collect_sorted_rows

MODEL = "piece_bpe_32k.model"
NUM_SAMPLES = 20_000
# SentencePiece encodes a space as U+2581, so no piece represents a literal U+2581.
SPACE_MARKER_SWAP = str.maketrans(" ▁", "▁ ")


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(tokenizer_file(MODEL), sharpness=0.2)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(tokenizer_file(MODEL))


def enumerate_id_sequences(text, tokenizer):
    """Yield every ID sequence that encodes the text, with byte fallback for unknown characters."""
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        head = [tokenizer.piece_to_id(text[:end].translate(SPACE_MARKER_SWAP))]
        if head == [tokenizer.unk_id()] and end == 1:
            head = [
                tokenizer.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            ]
        if head != [tokenizer.unk_id()]:
            yield from (
                (*head, *tail) for tail in enumerate_id_sequences(text[end:], tokenizer)
            )


def all_segmentations(text, tokenizer, vocabulary):
    """Map each segmentation from :func:`enumerate_id_sequences` to its probability."""
    paths = enumerate_id_sequences(f" {text}", tokenizer)
    weights = {ids: math.exp(vocabulary.log_weights[list(ids)].sum()) for ids in paths}
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draws(text, vocabulary, count, repeats):
    seeds = np.random.default_rng(0).integers(0, 2**64, repeats, np.uint64)
    return SegmentationLattice([f" {text}".encode()] * repeats, vocabulary).sample(
        seeds, count
    )


@pytest.mark.parametrize("text", ["the  né", "an),映像\U0001fae8the7in"])
def test_returns_each_segmentation_once_when_count_exceeds_total(
    library, vocabulary, text
):
    expected = all_segmentations(text, library, vocabulary)
    (samples,) = draws(text, vocabulary, len(expected) + 3, repeats=1)
    assert len(samples) == len(expected) > 20
    assert {tuple(s.ids): math.exp(s.log_prob) for s in samples} == pytest.approx(
        expected
    )
    assert [s.log_inclusion for s in samples] == [0.0] * len(samples)


@pytest.mark.parametrize("text", ["an to", "aaaaaa"])
def test_distribution_matches_sampling_without_replacement(library, vocabulary, text):
    probabilities = all_segmentations(text, library, vocabulary)
    first_draw_freq = Counter()
    second_draw_freq = Counter()
    estimated_probs = Counter()
    for samples in draws(text, vocabulary, 3, NUM_SAMPLES):
        paths = [tuple(sample.ids) for sample in samples]
        assert len(set(paths)) == 3
        first_draw_freq[paths[0]] += 1 / NUM_SAMPLES
        second_draw_freq[paths[1]] += 1 / NUM_SAMPLES
        for ids, sample in zip(paths, samples):
            estimated_probs[ids] += (
                math.exp(sample.log_prob - sample.log_inclusion) / NUM_SAMPLES
            )

    for ids, prob in probabilities.items():
        second_draw_prob = sum(
            p * prob / (1 - p)
            for other_ids, p in probabilities.items()
            if other_ids != ids
        )
        assert (first_draw_freq[ids], second_draw_freq[ids]) == pytest.approx(
            (prob, second_draw_prob), abs=0.012
        )
        assert estimated_probs[ids] == pytest.approx(prob, abs=0.004)


def test_lattice_size_is_constant_for_repeated_text_without_spaces(vocabulary):
    short_lattice, long_lattice = (
        SegmentationLattice(["映像を見る。".encode() * repeats], vocabulary)
        for repeats in (2, 5000)
    )
    assert len(long_lattice.piece) == len(short_lattice.piece)


def test_long_word_threshold_does_not_affect_samples(vocabulary, monkeypatch):
    text = f"{'a' * 700} the {'=' * 300}映像{' ' * 400}{'a' * 700}"
    results = []
    for threshold in (1, 256, 10_000):
        monkeypatch.setattr(piece_lattice, "_LONG_WORD", threshold)
        results.append(
            [sample for row in draws(text, vocabulary, 3, repeats=4) for sample in row]
        )
    for expected, *others in zip(*results, strict=True):
        for sample in others:
            assert sample.ids.tolist() == expected.ids.tolist()
            assert sample[1:] == pytest.approx(expected[1:])


def test_every_sample_decodes_to_original_text(spark, library, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000), " " * 300, "a" * 300_000]
    docs_df = with_clashing_columns(make_documents_df(spark, enumerate(texts)))
    samples_df = sample_segmentations(docs_df, vocabulary, 3)
    rows = samples_df.withColumn(
        "decoded", decode_pieces(col("ids"), vocabulary)
    ).collect()
    for row in rows:
        assert row.round_trips
        assert row.decoded == library.decode(row.ids) == (texts[row.doc_id] or "")
        assert -math.inf < min(row.log_prob, row.log_inclusion) <= 0
    distinct_counts = Counter(
        doc_id for doc_id, _ in {(row.doc_id, tuple(row.ids)) for row in rows}
    )
    for doc_id, text in enumerate(texts):
        prefix_segmentations = enumerate_id_sequences(
            f" {text[:100]}" if text else "", library
        )
        assert distinct_counts[doc_id] == len(list(islice(prefix_segmentations, 3)))


def test_samples_depend_on_key_and_seed_but_not_on_neighbouring_rows(spark, vocabulary):
    def collect_samples(rows, seed=0):
        docs_df = make_documents_df(spark, rows).coalesce(1)
        return collect_sorted_rows(
            sample_segmentations(docs_df, vocabulary, 2, seed=seed)
        )

    text = generate_text(0, 50)
    single_row_samples = collect_samples([(None, text)])
    batch_samples = collect_samples(
        [(1, generate_text(1, 99)), (None, text), (2, text), (None, text)]
    )
    assert [row for row in batch_samples if row[0] is None] == [
        single_row_samples[0]
    ] * 2 + [single_row_samples[1]] * 2
    assert (
        len(
            {
                tuple(row[2])
                for row in batch_samples + collect_samples([(None, text)], seed=1)
            }
        )
        == 8
    )


def test_decoding_matches_sentencepiece_and_handles_invalid_ids(
    spark, library, vocabulary
):
    valid_sequences = [
        library.encode("a  b 映\n", add_bos=True, add_eos=True),
        [],
        [264, 0, 200],
    ]
    sequences_df = create_dataframe(
        spark, "ids array<int>", zip([*valid_sequences, None, [264, None, -1, 10**6]])
    )
    expected = [
        *map(library.decode, valid_sequences),
        None,
        library.decode([264, 0, 0, 0]),
    ]
    assert_rows(
        sequences_df.select(decode_pieces(col("ids"), vocabulary)), zip(expected)
    )
