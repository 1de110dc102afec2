"""Per-file Bloom filters on object type, used to prune the index files a search has to read.

These are blocked Bloom filters (Putze, Sanders and Singler, 2007): all bits for a type lie in one
64-bit word. Filter lengths are powers of two and a term probes one word per length, so routing is
an equi-join on (length, word) instead of a cross join of terms and files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from clipdex.operators.archive import FILE_TYPE_KEYS, Archive
from clipdex.operators.joins import join_lookup
from clipdex.operators.search import clean_term_list
from clipdex.sources.workspace import checkpoint

# At least 16 bits per type, with 6 of them set, gives a false positive rate below 0.5%.
_TYPES_PER_WORD = 4
_BITS_PER_TYPE = 6
_WORD_BITS = 64
_MAX_LOG_LENGTH = 40

# A filter fits in one row unless its file has over 250,000 types; larger ones are split into pages.
_WORDS_PER_PAGE = 2**16


def build_bloom_filters(archive: Archive) -> DataFrame:
    """Build a Bloom filter for each file, stored as its ``log_length`` and non-zero ``words``."""
    file_types = checkpoint(
        archive.lists.filter(size("document_ids") > 0).select(*FILE_TYPE_KEYS)
    )
    log_length = ceil(log2(ceil(count("*") / _TYPES_PER_WORD))).cast("int")
    filter_lengths = file_types.groupBy("index_file").agg(
        log_length.alias("log_length")
    )
    word_no = col("word_no")
    return (
        join_lookup(file_types, filter_lengths, ["index_file"])
        .groupBy("index_file", "log_length", _word_index("object_type"))
        .agg(bit_or(_bit_mask("object_type")).alias("bits"))
        .groupBy(
            "index_file", "log_length", floor(word_no / _WORDS_PER_PAGE).alias("page")
        )
        .agg(sort_array(collect_list(struct(word_no, "bits"))).alias("words"))
    )


def get_query_terms(queries: DataFrame) -> DataFrame:
    """Return each distinct ``term`` that the saved queries include or exclude."""
    terms = concat(clean_term_list("include_types"), clean_term_list("exclude_types"))
    return queries.select(explode(terms).alias("term")).distinct()


def route_terms(terms: DataFrame, filters: DataFrame) -> DataFrame:
    """Map each distinct ``term`` to every ``index_file`` containing it, plus false positives."""
    probes = terms.withColumn(
        "log_length", explode(sequence(lit(0), lit(_MAX_LOG_LENGTH)))
    ).select("term", "log_length", _word_index("term"), _bit_mask("term").alias("mask"))
    words = filters.select("index_file", "log_length", inline("words"))
    return (
        join_lookup(words, probes, ["log_length", "word_no"])
        .filter(col("bits").bitwiseAND(col("mask")) == col("mask"))
        .select("term", "index_file")
    )


def _word_index(column: str) -> Column:
    return pmod(xxhash64(column), _power_of_two(col("log_length"))).alias("word_no")


def _bit_mask(column: str) -> Column:
    bit_positions = (
        pmod(xxhash64(lit(seed), column), _WORD_BITS) for seed in range(_BITS_PER_TYPE)
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit), map(_power_of_two, bit_positions)
    )


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), exponent.cast("int"))
