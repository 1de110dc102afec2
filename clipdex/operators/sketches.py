"""Approximate aggregations using sketches, whose size is bounded regardless of input size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    size,
    sort_array,
    spark_partition_id,
    theta_difference,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from clipdex.functions.text import tokenize_words
from clipdex.operators.detections import (
    deduplicate_detections,
    filter_indexable,
    filter_valid_confidence,
)
from clipdex.operators.joins import Lookup
from clipdex.operators.matching import ANY_TERM, explode_clause_terms
from clipdex.operators.ordering import top_n_per_group
from clipdex.operators.overlap import with_single_kind, find_overlapping_sets
from clipdex.operators.search import build_type_clauses

# HyperLogLog and theta sketches both use 2**14 entries, for a standard error of 0.8%.
_LG_NOMINAL_ENTRIES = 14

# Number of groups in which partial word sketches are combined before the final merge.
_MERGE_GROUPS = 64


def build_daily_document_sketches(detections: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of documents per type and ``landed_on`` date."""
    return (
        filter_indexable(detections)
        .groupBy("object_type", col("landed_at").cast("date").alias("landed_on"))
        .agg(hll_sketch_agg(_document_hash(), _LG_NOMINAL_ENTRIES).alias("sketch"))
    )


def estimate_documents(daily_sketches: DataFrame) -> DataFrame:
    """Return each type's ``active_days`` and approximate distinct document count.

    Filter the input sketches to select a date range.
    """
    return daily_sketches.groupBy("object_type").agg(
        count("*").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_documents"),
    )


def build_type_sketches(postings: DataFrame) -> DataFrame:
    """Build one theta ``sketch`` of documents per type.

    Unlike HyperLogLog sketches, theta sketches support intersection.
    """
    return postings.groupBy("object_type").agg(
        theta_sketch_agg(_document_hash(), _LG_NOMINAL_ENTRIES).alias("sketch")
    )


def estimate_hits(queries: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return ``approx_hits`` per saved query, using only :func:`build_type_sketches` output."""

    def union_sketches(sketch: Column | str) -> Column:
        return theta_union_agg(sketch, _LG_NOMINAL_ENTRIES)

    terms = Lookup(explode_clause_terms(build_type_clauses(queries, "query_id")))
    all_documents_sketch = sketches.select(lit(ANY_TERM), union_sketches("sketch"))
    term_sketches = sketches.toDF("term", "sketch").union(all_documents_sketch)
    included_sketch = when(col("is_wanted") | (col("term") == ANY_TERM), col("sketch"))
    combined = (
        terms.join_to(term_sketches, ["term"])
        .groupBy("query_id", "needed")
        .agg(
            count(included_sketch).alias("known"),
            union_sketches(included_sketch).alias("any"),
            union_sketches(when(col("is_unwanted"), col("sketch"))).alias("excluded"),
            # Used only for AND queries, where every term is required.
            theta_intersection_agg("sketch").alias("all"),
        )
        .filter(col("known") >= col("needed"))
    )
    is_and = col("needed") > 1
    hits = when(is_and, col("all")).otherwise(theta_difference("any", "excluded"))
    estimates = combined.select(
        "query_id", theta_sketch_estimate(hits).alias("approx_hits")
    )
    return (
        queries.select("query_id")
        .join(estimates, "query_id", "left")
        .fillna({"approx_hits": 0})
    )


def estimate_confidence_quantiles(detections: DataFrame) -> DataFrame:
    """Return each type's ``instances`` and confidence percentiles ``p10``, ``p50`` and ``p90``.

    The percentiles have a rank error of at most 0.1%.
    """
    percentiles = (10, 50, 90)
    quantiles = percentile_approx("confidence", [p / 100 for p in percentiles], 1000)
    return (
        deduplicate_detections(
            filter_valid_confidence(detections), "object_type", "confidence"
        )
        .groupBy("object_type")
        .agg(
            count("*").alias("instances"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def find_frequent_words(
    texts: DataFrame, text_col: str, min_share: float = 0.001
) -> DataFrame:
    """Return all words with at least ``min_share`` of all occurrences, and none below half of that.

    A frequent-items sketch that tracks n words has an error of at most 3.5 / n of all occurrences.
    The sketch is sized to keep this under a quarter of ``min_share``, and the threshold is set at
    three quarters of ``min_share``.
    """
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    merged_sketch = (
        texts.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .select("group", explode(tokenize_words(text_col)).alias("word"))
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", "word", lit(max_tracked)).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        # Group by a constant: a global aggregation fails when a task has no sketches to merge.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", "sketch", lit(max_tracked)).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    top_words = call_function("approx_top_k_estimate", "sketch", lit(top_k))
    return (
        merged_sketch.select("total", inline(top_words))
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .select(col("item").alias("word"), col("count").alias("approx_occurrences"))
    )


def find_related_types(
    postings: DataFrame,
    min_similarity: float = 0.3,
    min_documents: int = 5,
    sketch_size: int = 512,
) -> DataFrame:
    """Find pairs of types with similar posting lists, using bottom-k MinHash on distinct postings.

    Each sketch holds a type's ``sketch_size`` smallest document hashes, so downstream work scales
    with the number of types rather than documents. Shorter lists are compared exactly. The
    threshold is three quarters of ``min_similarity``, several standard errors below it.
    """
    threshold = 0.75 * min_similarity
    hashed = postings.select(
        col("object_type").alias("set"), _document_hash().alias("element")
    )
    sampled = top_n_per_group(hashed, ["set"], ["element"], sketch_size)
    sketches = Lookup(
        sampled.groupBy("set")
        .agg(collect_list("element").alias("sketch"))
        .filter(size("sketch") >= min_documents)
    )
    # Prune pairs with two lower bounds: the overlap required of two minimum-size lists, and the
    # Jaccard similarity of two sketches whose estimate meets the threshold.
    min_overlap = math.ceil(2 * min_documents * min_similarity / (1 + min_similarity))
    elements = sketches.rows.select(
        "set", size("sketch").alias("size"), explode("sketch").alias("element")
    )
    pairs = find_overlapping_sets(
        with_single_kind(elements), min_overlap, threshold / 2
    )
    for side in "ab":
        pairs = sketches.join_to(
            pairs, [f"set_{side}"], names=[f"set_{side}", f"sketch_{side}"]
        )

    union_sketch = F.slice(
        sort_array(array_union("sketch_a", "sketch_b")), 1, sketch_size
    )
    shared_hashes = array_intersect(
        "of_either", array_intersect("sketch_a", "sketch_b")
    )
    return (
        pairs.withColumn("of_either", union_sketch)
        .select(
            least("set_a", "set_b").alias("type_a"),
            greatest("set_a", "set_b").alias("type_b"),
            (size(shared_hashes) / size("of_either")).alias("approx_similarity"),
        )
        .filter(col("approx_similarity") >= threshold)
    )


def _document_hash() -> Column:
    """Hash the document id, because sketches ignore empty strings, which are valid ids."""
    return xxhash64("document_id")
