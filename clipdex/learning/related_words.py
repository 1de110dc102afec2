"""Find related words by the similarity of their co-occurrence vectors.

Each word is a sparse vector of its pointwise mutual information (PMI) with neighbouring words,
which is comparable to word2vec on similarity tasks (Levy, Goldberg and Dagan, 2015). Unlike MLlib's
Word2Vec it is deterministic, and the model is a table that never has to fit on one machine.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    size,
    sqrt,
    when,
)

from clipdex.functions.evaluation import pushdown_barrier
from clipdex.functions.text import tokenize_words
from clipdex.operators.joins import Lookup, join_lookup
from clipdex.operators.ordering import top_n_per_group
from clipdex.operators.words import build_word_postings
from clipdex.sources.workspace import checkpoint

# Added to every squared norm, so that words with very few neighbours get low similarity scores.
_SHRINKAGE = 10.0

_SIMILARITY_DECIMALS = 9


def build_word_vectors(
    texts: DataFrame,
    text_col: str,
    window: int = 4,
    min_count: int = 3,
    min_lift: float = 2.0,
) -> DataFrame:
    """Build PMI vectors of L2 norm at most 1, as rows of (``word``, ``neighbour``, ``weight``).

    Totals are computed before filtering. A pair is kept if it co-occurs at least ``min_count``
    times and at least ``min_lift`` times as often as expected under independence.
    """
    sequences = texts.select(
        pushdown_barrier(tokenize_words(text_col)).alias("sequence")
    )
    totals = Lookup(_count_neighbours(sequences, window), everything=F.sum("total"))
    pairs = cooccurrences = checkpoint(
        _count_cooccurrences(sequences, window).filter(col("meetings") >= min_count)
    )
    for join_key in ("word", "neighbour"):
        pairs = totals.join_to(
            pairs,
            [join_key],
            names=[join_key, f"{join_key}_total"],
            keyed_like=cooccurrences,
        )

    expected_count = (
        col("word_total") / totals.figures["everything"] * col("neighbour_total")
    )
    pmi = checkpoint(
        pairs.select(
            "word",
            "neighbour",
            log(col("meetings") / expected_count).alias("information"),
        ).filter(col("information") >= math.log(min_lift))
    )
    norms = pmi.groupBy("word").agg(
        sqrt(F.sum(col("information") ** 2) + _SHRINKAGE).alias("length")
    )
    return join_lookup(pmi, norms, ["word"]).select(
        "word", "neighbour", (col("information") / col("length")).alias("weight")
    )


def expand_queries(queries: DataFrame, vectors: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` words by cosine similarity for every word of each ``query_text``."""
    query_words = build_word_postings(queries, "query_text", "query_id")
    query_vectors = join_lookup(
        vectors, query_words.select("word").distinct(), ["word"], "semi"
    )
    cosine = F.round(F.sum(col("weight") * col("related_weight")), _SIMILARITY_DECIMALS)
    # Partition by candidate word so that each dot product is summed within one partition.
    candidate_vectors = vectors.toDF(
        "related_word", "neighbour", "related_weight"
    ).repartition("related_word")
    similarities = (
        join_lookup(candidate_vectors, query_vectors, ["neighbour"])
        .filter(col("word") != col("related_word"))
        .groupBy("word", "related_word")
        .agg(cosine.alias("similarity"))
    )
    top_matches = top_n_per_group(
        similarities, ["word"], [desc("similarity"), "related_word"], limit
    )
    return join_lookup(query_words, top_matches, ["word"]).select(
        "query_id", "word", "place", "related_word", "similarity"
    )


def _count_neighbours(sequences: DataFrame, window: int) -> DataFrame:
    """Count each word's ``total`` number of neighbours across all its occurrences."""
    tokens_before = col("index")
    tokens_after = col("length") - col("index") - 1
    neighbour_count = least(tokens_before, lit(window)) + least(
        tokens_after, lit(window)
    )
    return (
        sequences.withColumn("length", size("sequence"))
        .select("length", posexplode("sequence").alias("index", "word"))
        .groupBy("word")
        .agg(F.sum(neighbour_count).alias("total"))
    )


def _count_cooccurrences(sequences: DataFrame, window: int) -> DataFrame:
    """Count how often each pair of words co-occurs within ``window`` tokens on either side.

    Co-occurrence is symmetric, so a pair is counted in one order and mirrored after the shuffle.
    """
    distance = col("distance")
    pair_count = greatest(size("sequence") - distance, lit(0))
    pairs = arrays_zip(
        F.slice("sequence", 1, pair_count),
        F.slice("sequence", distance + 1, pair_count),
    )
    low, high = col("low"), col("high")
    return (
        sequences.withColumn("distance", explode(lit(list(range(1, window + 1)))))
        .select(inline(pairs).alias("one", "other"))
        .groupBy(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
        .agg(count("*").alias("pairs"))
        .withColumn("meetings", col("pairs") * when(low == high, 2).otherwise(1))
        .withColumn("word", explode(array_distinct(array(low, high))))
        .withColumn("neighbour", when(col("word") == low, high).otherwise(low))
        .select("word", "neighbour", "meetings")
    )
