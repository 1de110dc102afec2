"""Language identification using error-correcting output codes (ECOC).

Each language has a binary codeword, and each bit is predicted by a binary classifier over byte
n-grams. A text's margins are decoded to the codeword with minimum loss, weighting each bit by its
training accuracy for that language (Escalera, Pujol and Radeva, "On the Decoding Process in Ternary
Error-Correcting Output Codes", 2010). This corrects a small number of bit errors, and a text that
falls between two codewords is flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    xxhash64,
)

from clipdex.llm.rows import sanitize_text
from clipdex.sources.workspace import passing_scratch, save_step

UNDETERMINED = "und"

# The model has one weight per bucket and bit, so these two constants cap its size at 42 MB.
_BUCKET_BITS = 17
MAX_LANGUAGES = 256

_NUM_BUCKETS = 2**_BUCKET_BITS
_WINDOW_BYTES = 2**14
# Up to this many languages, use an exhaustive code with one bit per binary split of the languages.
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
# Weight used to smooth each language's n-gram distribution toward the mean of all languages.
_SMOOTHING = 0.01

# Bit masks that select the first one to four bytes of a little-endian uint32.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_ASCII_LETTERS_ONLY = bytes(
    n if n > 127 or chr(n).isalpha() else ord(" ") for n in range(256)
)

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC language classifier with one row of +1/-1 ``codewords`` per language.

    ``classifiers`` is a weight matrix with one row per n-gram bucket and one column per bit.
    ``reliability`` holds the training accuracy per language and bit.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    classifiers: np.ndarray
    reliability: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Compute per-bit margins over the full text; they grow with the square root of its length."""
        weight_sums = np.zeros(self.classifiers.shape[1])
        num_ngrams = 1
        for buckets in _hash_ngrams(text):
            weight_sums += np.einsum("gb->b", self.classifiers.take(buckets, axis=0))
            num_ngrams += len(buckets)
        return weight_sums / math.sqrt(num_ngrams)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        losses = np.logaddexp(0, -self.codewords * margins)
        distances = len(margins) * np.average(losses, axis=1, weights=self.reliability)
        likelihoods = np.exp(distances.min() - distances)
        return likelihoods / likelihoods.sum()

    def predict(self, text: str, min_odds: float) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether the result is ambiguous."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        probabilities = self.decode(self.margins(text))
        *_, second_prob, best_prob = sorted([0.0, *probabilities.tolist()])
        return (
            self.languages[probabilities.argmax()],
            best_prob,
            best_prob < min_odds * second_prob,
        )


def fit_language_model(
    train_df: DataFrame, *, rows_per_language: int = 5000
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and a letter in ``text``; other columns are ignored.

    Texts are deduplicated, so duplicates cannot dominate a language's sample. A language with more
    than ``rows_per_language`` distinct texts is downsampled by text hash to about that many. Counts
    are aggregated in Spark, and only the totals per language and bucket are collected to the
    driver. If there are no valid rows, the model always predicts ``und``.
    """
    is_valid = col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    train_df = train_df.select(col("lang").cast("string"), "text").filter(is_valid)
    distinct_counts = train_df.groupBy("lang").agg(approx_count_distinct("text"))
    lang_counts = dict(distinct_counts.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    codewords = make_codewords(len(lang_counts))
    initial_weights = np.zeros((_NUM_BUCKETS, codewords.shape[1]), np.float32)
    model = LanguageModel(
        tuple(lang_counts), codewords, initial_weights, np.ones(codewords.shape)
    )
    if len(lang_counts) < 2:
        return model

    label = array_position(lit(list(lang_counts)), col("lang")) - 1
    sample_rate = get(
        lit([rows_per_language / count for count in lang_counts.values()]), label
    )
    is_sampled = pmod(xxhash64("text", "lang"), 2**40) < sample_rate * 2**40
    sample = (
        train_df.filter(is_sampled)
        .select(label, sanitize_text("text"))
        .toDF("label", "text")
    )
    with passing_scratch(train_df.sparkSession):
        return _train(model, save_step(sample.distinct()))


def predict_language(
    text: Column, model: LanguageModel, min_odds: float = 2.0
) -> Column:
    """Return a struct of ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A text is ambiguous unless the top language is at least ``min_odds`` times as likely as the
    runner-up. Null text or text with no letters is predicted as ``und`` with score 0 and flagged as
    ambiguous. Ties go to the language that sorts first.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
        )
        return pa.array(
            [model.predict(text.as_py(), min_odds) for text in texts], result_type
        )

    return predict(sanitize_text(text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_odds: float = 2.0
) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_language` fields for each row, including duplicates.

    Predictions use the full ``text``, without truncation. Other columns are ignored.
    """
    prediction = predict_language(col("text"), model, min_odds).alias("prediction")
    return docs.select("doc_id", prediction).select("doc_id", "prediction.*")


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_odds: float = 2.0
) -> DataFrame:
    """Keep rows whose ``text`` has a letter and is unambiguous, preserving columns and duplicates."""
    return docs.filter(~predict_language(col("text"), model, min_odds)["ambiguous"])


def make_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one well-separated row per language and both signs per column."""
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 1))
        return 2.0 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], (num_languages, 1)), num_bits)
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(candidates, key=lambda code: np.triu(code @ code.T + num_bits, 1).max())


def _train(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Fit the classifiers in one pass over the sample, and measure their accuracy in another."""
    num_languages, num_bits = model.codewords.shape
    ngram_counts = _sum_by_label(
        sample, _accumulate_ngram_counts, (num_languages, _NUM_BUCKETS)
    )
    model = replace(
        model, classifiers=_fit_bit_classifiers(ngram_counts, model.codewords)
    )
    bit_stats = _sum_by_label(
        sample, partial(_accumulate_correct_bits, model), (num_languages, 1 + num_bits)
    )
    return replace(model, reliability=(bit_stats[:, 1:] + 1) / (bit_stats[:, :1] + 2))


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all 1- to 4-byte n-grams, one chunk of the text at a time."""
    words = text.lower().encode().translate(_ASCII_LETTERS_ONLY).split()
    padded = b"   %b   " % b" ".join(words)
    four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    for start in range(0, len(four_grams), _WINDOW_BYTES):
        ngrams = four_grams[start : start + _WINDOW_BYTES].copy() & _NGRAM_MASKS
        yield (ngrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)).ravel()


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit Naive Bayes weights for each bit, weighting languages equally within each class.

    Each decision threshold is the midpoint between the closest positive and negative languages.
    """
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothing = _SMOOTHING * (freqs.mean(axis=0) + 1 / _NUM_BUCKETS)
    weights = np.empty((_NUM_BUCKETS, codewords.shape[1]), np.float32)
    for bit, has_bit in enumerate(codewords.T > 0):
        pos_probs, neg_probs = (
            mask @ freqs / mask.sum() + smoothing for mask in (has_bit, ~has_bit)
        )
        log_ratios = np.log(pos_probs / neg_probs)
        mean_scores = freqs @ log_ratios
        weights[:, bit] = (
            log_ratios - (mean_scores[has_bit].min() + mean_scores[~has_bit].max()) / 2
        )
    weights[~counts.any(axis=0)] = 0
    return weights


def _accumulate_ngram_counts(totals: np.ndarray, label: int, text: str) -> None:
    for buckets in _hash_ngrams(text):
        np.add.at(totals, buckets, 1)


def _accumulate_correct_bits(
    model: LanguageModel, totals: np.ndarray, label: int, text: str
) -> None:
    totals[0] += 1
    totals[1:] += model.margins(text) * model.codewords[label] > 0


def _sum_by_label(sample: DataFrame, accumulate, shape: tuple[int, int]) -> np.ndarray:
    """Aggregate one row of totals per label, calling ``accumulate(totals, label, text)`` per text."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(partial(np.zeros, shape[1], np.int64))
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                accumulate(totals[label], label, text.as_py())
        for label, row in totals.items():
            indices = np.flatnonzero(row)
            yield pa.record_batch(
                {"cell": label * shape[1] + indices, "amount": row[indices]}
            )

    partial_sums = sample.mapInArrow(aggregate_partition, "cell bigint, amount bigint")
    indices, sums = partial_sums.groupBy("cell").sum("amount").toArrow().columns
    result = np.zeros(shape, np.float32)
    result.flat[indices.to_numpy()] = sums.to_numpy()
    return result
