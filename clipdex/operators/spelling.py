"""Fuzzy matching of object types: spelling variants and suggestions for misspelled terms."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    desc,
    explode,
    from_json,
    length,
    levenshtein,
    lit,
    lower,
    size,
    struct,
    substr,
    xxhash64,
)

from clipdex.functions.text import normalize_spelling
from clipdex.operators.archive import Archive
from clipdex.operators.joins import Lookup, join_lookup, get_shuffle_partitions
from clipdex.operators.ordering import top_n_per_group
from clipdex.sources.workspace import checkpoint

MAX_EDITS = 2
_NUM_SEGMENTS = 6


class _EditPattern(NamedTuple):
    """The two segments of a type name that may contain edits, and the resulting offsets.

    The text between the segments is offset by ``shift``, and the text after them by ``growth``.
    """

    first: int
    second: int
    shift: int = 0
    growth: int = 0


_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))
_ZERO_EDIT_PATTERNS = [_EditPattern(*pair) for pair in _SEGMENT_PAIRS]

# Two edits fall either within adjacent segments, or one each in two non-adjacent segments.
_TWO_EDIT_PATTERNS = [
    _EditPattern(first, first + 1, 0, growth)
    for first in range(_NUM_SEGMENTS - 1)
    for growth in range(-MAX_EDITS, MAX_EDITS + 1)
] + [
    _EditPattern(first, second, shift, shift + delta)
    for first, second in _SEGMENT_PAIRS
    if second > first + 1
    for shift, delta in product((-1, 0, 1), repeat=2)
]


def find_spelling_variants(postings: DataFrame) -> DataFrame:
    """Find types that share a normalized spelling.

    Each row includes the most frequent variant and the number of documents an exact search misses.
    """
    postings = checkpoint(postings)
    spellings = checkpoint(
        postings.groupBy("object_type")
        .agg(count("*").alias("document_count"))
        .withColumn("folded", normalize_spelling("object_type"))
    )
    most_frequent = F.min(struct(-col("document_count"), "object_type"))["object_type"]
    variant_groups = (
        spellings.groupBy("folded")
        .agg(count("*").alias("spellings"), most_frequent.alias("preferred_type"))
        .filter(col("spellings") > 1)
    )
    variants = Lookup(join_lookup(spellings, variant_groups, ["folded"]))
    group_document_counts = (
        variants.join_to(postings, ["object_type"])
        .groupBy("folded")
        .agg(count_distinct("document_id").alias("form_documents"))
    )
    return join_lookup(variants.rows, group_document_counts, ["folded"]).select(
        "object_type",
        "folded",
        "document_count",
        "preferred_type",
        (col("form_documents") - col("document_count")).alias("missed_documents"),
    )


def suggest_types(
    unmatched_terms: DataFrame, archive: Archive, limit: int = 3
) -> DataFrame:
    """Suggest the file's closest types within two edits for each (``index_file``, ``term``).

    Matching is case-insensitive. The same terms and types recur in many files, so spellings are
    deduplicated before comparison.
    """
    unmatched_terms = checkpoint(
        unmatched_terms.select("index_file", "term", lower("term").alias("typed"))
    )
    types = archive.lists.select(
        "index_file",
        col("object_type").alias("suggestion"),
        lower("object_type").alias("known"),
        size("document_ids").alias("document_count"),
    ).filter(col("document_count") > 0)
    fuzzy_matches = find_fuzzy_matches(
        unmatched_terms.select("typed"), types.select("known")
    )
    candidates = join_lookup(unmatched_terms, fuzzy_matches, ["typed"]).join(
        types, ["index_file", "known"]
    )
    order = ["distance", desc("document_count"), "suggestion"]
    return top_n_per_group(candidates, ["index_file", "term"], order, limit).select(
        "index_file", "term", "place", "suggestion", "distance"
    )


def find_fuzzy_matches(query_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return all (``typed``, ``known``) pairs within two edits, with their Levenshtein ``distance``.

    Each known string is split into six segments. Two edits affect at most two of them, so a match
    contains the other four at nearly the same offsets. Both sides hash these unedited segments
    into signatures, and the distance is computed only for pairs that share a signature.
    """
    return (
        _with_signatures(vocabulary, "known", _ZERO_EDIT_PATTERNS)
        .join(
            _with_signatures(query_terms, "typed", _TWO_EDIT_PATTERNS).hint("merge"),
            "remainder",
        )
        .select("typed", "known")
        .distinct()
        .withColumn("distance", levenshtein("typed", "known"))
        .filter(col("distance") <= MAX_EDITS)
    )


def _with_signatures(
    texts: DataFrame, column: str, patterns: Sequence[_EditPattern]
) -> DataFrame:
    """Hash each distinct string's unedited segments into one ``remainder`` per edit pattern."""
    first, second, shift, growth = (
        col("_damage")[n] for n in range(len(_EditPattern._fields))
    )
    original_length = col("_length") - growth

    def segment_start(segment: Column) -> Column:
        return call_function("div", segment * original_length, lit(_NUM_SEGMENTS)).cast(
            "int"
        )

    def slice_text(start: Column, end: Column, offset: Column | int) -> Column:
        return substr(column, start + offset + 1, end - start)

    signature = xxhash64(
        original_length,
        first,
        second,
        slice_text(lit(0), segment_start(first), 0),
        slice_text(segment_start(first + 1), segment_start(second), shift),
        slice_text(segment_start(second + 1), original_length, growth),
    )
    pattern_array = from_json(lit(json.dumps(patterns)), "array<array<int>>")
    # Fix the partition count, or Spark would coalesce the small input to one before the explode.
    return (
        texts.distinct()
        .repartition(get_shuffle_partitions(texts.sparkSession), column)
        .withColumn("_length", length(column))
        .withColumn("_damage", explode(pattern_array))
        .select(column, signature.alias("remainder"))
        .distinct()
    )
