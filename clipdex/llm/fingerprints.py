"""Document fingerprinting with scaled MinHash (FracMinHash) sketches, using only column expressions.

A sketch contains every shingle hash in the lowest ``1 / scale`` of the hash range. All texts sample
the same shingles, so sketch size grows with text length, a collection's sketch is the union of its
members' sketches, and containment estimates stay accurate for texts of very different lengths.
Sketches are comparable if built with the same ``shingle_words`` and ``scale``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clipdex.functions.evaluation import let
from clipdex.sources.workspace import save_step

SHINGLE_WORDS = 5
SCALE = 8

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Compute the sketch of the full text as a sorted array of distinct shingle hashes.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    is a single shingle. If no hash falls below the threshold, the minimum hash is kept so that short
    texts remain distinguishable. Null or blank text produces an empty sketch.
    """
    words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")

    def hash_shingles(word_hashes: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = (
                get(word_hashes, start + offset) for offset in range(shingle_words)
            )
            return shiftrightunsigned(xxhash64(*shingle), 1)

        last_start = greatest(size(word_hashes) - shingle_words, lit(0))
        hashes = transform(sequence(lit(0), last_start), hash_shingle_at)
        return when(size(word_hashes) > 0, hashes).otherwise(word_hashes)

    return _select_sketch_hashes(
        let(transform(words, lambda word: xxhash64(word)), hash_shingles), scale
    )


def merge(left: Column, right: Column, scale: int = SCALE) -> Column:
    """Merge two sketches into the sketch of their union. A larger ``scale`` also downsamples it."""
    return _select_sketch_hashes(concat(left, right), scale)


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches. Returns 1 if both are empty."""

    def compute_jaccard(intersection_size: Column) -> Column:
        return try_divide(
            intersection_size, size(left) + size(right) - intersection_size
        )

    return coalesce(let(size(array_intersect(left, right)), compute_jaccard), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, scale: int = SCALE
) -> Column:
    """Estimate the fraction of ``query``'s shingles that occur in ``reference``.

    Returns null if ``query`` has no hash below the threshold, since the estimate is then undefined.
    """
    return let(
        _filter_below_threshold(query, scale),
        lambda sample: try_divide(
            size(array_intersect(sample, reference)), size(sample)
        ),
    )


def sketch_documents(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Replace the ``text`` column with its ``sketch``, without a shuffle.

    Returns one row per input row, including duplicates; null text produces an empty sketch. Other
    columns pass through, but an existing ``sketch`` column is overwritten.
    """
    return docs.withColumn("sketch", sketch(col("text"), shingle_words, scale)).drop(
        "text"
    )


def merge_sketches_by_group(
    sketches: DataFrame, keys: Sequence[str] = (), scale: int = SCALE
) -> DataFrame:
    """Merge each group's sketches, returning one row per ``hash`` to support groups of any size."""
    hashes = explode(_filter_below_threshold(col("sketch"), scale))
    return sketches.select(*keys, hashes.alias("hash")).distinct()


def estimate_corpus_containment(
    sketches: DataFrame, corpus: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Estimate the fraction of each document's shingles that occur anywhere in a sketched corpus.

    Returns ``doc_id``, the number of ``sampled`` hashes, and ``containment``, which is null if none
    were sampled. Rows with the same ``doc_id``, including null, are treated as one document.
    """
    corpus_hashes = save_step(
        merge_sketches_by_group(corpus, scale=scale).withColumn("is_known", lit(True))
    )
    hashes = explode_outer(_filter_below_threshold(col("sketch"), scale))
    return (
        save_step(sketches.select("doc_id", hashes.alias("hash")).distinct())
        .join(corpus_hashes, "hash", "left")
        .groupBy("doc_id")
        .agg(
            count("hash").alias("sampled"),
            try_divide(count("is_known"), count("hash")).alias("containment"),
        )
    )


def _filter_below_threshold(hashes: Column, scale: int) -> Column:
    return F.filter(hashes, lambda value: value <= _MAX_HASH // scale)


def _select_sketch_hashes(hashes: Column, scale: int) -> Column:
    def sample_hashes(values: Column) -> Column:
        threshold = greatest(lit(_MAX_HASH // scale), array_min(values))
        return let(
            threshold, lambda limit: F.filter(values, lambda value: value <= limit)
        )

    return sort_array(array_distinct(let(hashes, sample_hashes)))
