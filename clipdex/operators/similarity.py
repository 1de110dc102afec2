"""Exact nearest neighbours among the documents of a feed, by Jaccard similarity of their types.

Most clips contain a few common types, so nearly all documents in a large feed are similar to each
other and enumerating all similar pairs is infeasible. The search instead proceeds from high to low
similarity and stops early for documents whose top neighbours are final:

1. Among documents with identical type sets, only the first few by id are candidate neighbours.
2. Documents are joined on their largest subsets, keeping only the top documents per subset. A
   document with few types enumerates all its subsets; a larger one only those that omit a few
   types.
3. Documents whose results could still be improved by an unseen candidate fall back to the
   set-overlap join. The denser the feed, the fewer documents need this step.
"""

from __future__ import annotations

from itertools import accumulate, takewhile
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from clipdex.operators.joins import Lookup, join_lookup
from clipdex.operators.ordering import top_n_per_group
from clipdex.operators.overlap import find_overlapping_sets, set_fingerprint
from clipdex.sources.workspace import checkpoint

# Maximum subsets enumerated per document. Shifts work between steps without affecting the result.
_MAX_SUBSETS = 256

_DOCUMENT_KEYS = ("feed", "document_id")
_SUBSET_KEYS = ("subset_a", "subset_b")


def similar_documents(
    postings: DataFrame, min_similarity: float = 0.5, limit: int = 3
) -> DataFrame:
    """Return each document's nearest neighbours, given distinct (``feed``, document, type) rows.

    ``min_similarity`` must be positive. Ties are broken by smallest id.
    """
    postings = checkpoint(postings)
    documents = checkpoint(
        postings.groupBy(*_DOCUMENT_KEYS).agg(
            F.count("*").alias("size"), set_fingerprint("object_type").alias("type_set")
        )
    )
    type_set_keys = ["feed", "size", "type_set"]
    representatives = Lookup(
        top_n_per_group(documents, type_set_keys, ["document_id"], limit + 1).drop(
            "place"
        )
    )
    exact_matches = representatives.join_to(
        documents, type_set_keys, names=["feed", "similar_id", "size", "type_set"]
    ).select(*_DOCUMENT_KEYS, "similar_id", lit(1.0).alias("similarity"))

    candidate_postings = checkpoint(
        representatives.join_to(postings, _DOCUMENT_KEYS).drop("type_set")
    )
    candidates = exact_matches.union(
        _find_subset_neighbours(candidate_postings, min_similarity, limit)
    )
    neighbours = checkpoint(_get_top_neighbours(candidates, limit))
    unresolved = Lookup(
        _find_unresolved_documents(
            representatives.rows, neighbours, min_similarity, limit
        ),
        open=count_if("is_open"),
    )
    if not unresolved.figures["open"]:
        return neighbours
    remaining_neighbours = _find_remaining_neighbours(
        unresolved.join_to(candidate_postings, _DOCUMENT_KEYS), min_similarity
    )
    return _get_top_neighbours(
        neighbours.drop("place").union(remaining_neighbours), limit
    )


def _get_top_neighbours(candidates: DataFrame, limit: int) -> DataFrame:
    neighbours = (
        candidates.filter(col("document_id") != col("similar_id"))
        .groupBy(*_DOCUMENT_KEYS, "similar_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_n_per_group(
        neighbours, _DOCUMENT_KEYS, [desc("similarity"), "similar_id"], limit
    ).select(*_DOCUMENT_KEYS, "place", "similar_id", "similarity")


def _min_subset_size(size: Column) -> Column:
    """Return the smallest subset size ``_MAX_SUBSETS`` allows for a document of this size."""

    def compute_min_size(num_types: int) -> int:
        counts = accumulate(
            comb(num_types, num_omitted) for num_omitted in range(num_types + 1)
        )
        return (
            num_types
            + 1
            - len(list(takewhile(lambda count: count <= _MAX_SUBSETS, counts)))
        )

    min_sizes = from_json(
        lit(str([compute_min_size(n) for n in range(_MAX_SUBSETS)])), "array<int>"
    )
    return coalesce(get(min_sizes, size), size)


def _find_subset_neighbours(
    postings: DataFrame, min_similarity: float, limit: int
) -> DataFrame:
    """Generate candidate neighbours by joining documents on shared subsets.

    The candidates include the best of all pairs whose intersection both documents enumerate. For a
    fixed intersection, the smallest documents are the most similar. Matching on only part of the
    intersection underestimates the similarity, but a top neighbour also matches on the full
    intersection.
    """
    size = col("size")

    def build_subset(subset_size: Column, *hashes: Column) -> Column:
        return struct(
            subset_size.alias("shared"),
            *(h.alias(n) for h, n in zip(hashes, _SUBSET_KEYS)),
        )

    # A subset's key is the XOR of its types' hashes, so removing a type takes one more XOR.
    def expand_subsets(acc: Column, type_hashes: Column) -> Column:
        def remove_type(subset: Column) -> Column:
            return build_subset(
                subset["shared"] - 1,
                *(subset[n].bitwiseXOR(type_hashes[n]) for n in _SUBSET_KEYS),
            )

        def can_shrink(subset: Column) -> Column:
            new_size = subset["shared"] - 1
            return (new_size >= col("smallest")) & (new_size / size >= min_similarity)

        return concat(acc, transform(F.filter(acc, can_shrink), remove_type))

    subsets = checkpoint(
        postings.filter(size < _MAX_SUBSETS)
        .withColumns(
            {name: xxhash64(lit(name), "feed", "object_type") for name in _SUBSET_KEYS}
        )
        .groupBy(*_DOCUMENT_KEYS, "size", _min_subset_size(size).alias("smallest"))
        .agg(
            collect_list(struct(*_SUBSET_KEYS)).alias("types"),
            build_subset(F.count("*"), *map(bit_xor, _SUBSET_KEYS)).alias("whole"),
        )
        .select(
            *_DOCUMENT_KEYS,
            "size",
            inline(aggregate("types", array("whole"), expand_subsets)),
        )
    )
    top_documents = (
        top_n_per_group(subsets, _SUBSET_KEYS, ["size", "document_id"], limit + 1)
        .groupBy(*_SUBSET_KEYS)
        .agg(collect_list(struct("document_id", "size")).alias("holders"))
        .filter(F.size("holders") > 1)
    )
    similarity = col("shared") / (size + col("holder.size") - col("shared"))
    return (
        join_lookup(subsets, top_documents, _SUBSET_KEYS)
        .withColumn("holder", explode("holders"))
        .select(
            *_DOCUMENT_KEYS,
            col("holder.document_id").alias("similar_id"),
            similarity.alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )


def _find_unresolved_documents(
    representatives: DataFrame, neighbours: DataFrame, min_similarity: float, limit: int
) -> DataFrame:
    """Return the documents for which the subset join may have missed a neighbour.

    ``is_open`` is true if a missed neighbour could rank in the top ``limit``. A pair is missed only
    if its intersection is below either document's minimum subset size. Together with the set sizes
    in the feed, this gives an upper bound on its similarity. A feed with n postings has fewer than
    sqrt(2n) distinct set sizes.
    """
    size = col("size")

    def compute_upper_bound(other_size: Column) -> Column:
        max_missed_overlap = (
            greatest(_min_subset_size(size), _min_subset_size(other_size)) - 1
        )
        overlap = least(max_missed_overlap, size, other_size)
        return overlap / (size + other_size - overlap)

    upper_bounds = (
        representatives.groupBy("feed")
        .agg(collect_set("size").alias("sizes"))
        .withColumn("size", explode("sizes"))
        .select(
            "feed",
            "size",
            array_max(transform("sizes", compute_upper_bound)).alias("ceiling"),
        )
    )
    return (
        join_lookup(
            representatives,
            upper_bounds.filter(col("ceiling") >= min_similarity),
            ["feed", "size"],
        )
        .join(neighbours.filter(col("place") == limit), list(_DOCUMENT_KEYS), "left")
        .select(
            *_DOCUMENT_KEYS,
            (col("ceiling") >= zeroifnull("similarity")).alias("is_open"),
        )
    )


def _find_remaining_neighbours(postings: DataFrame, min_similarity: float) -> DataFrame:
    """Return similar pairs with an ``is_open`` document and a large type set, in both directions."""
    is_large_set = col("size") >= _MAX_SUBSETS.bit_length()
    candidate_kinds = when(is_large_set, lit([False, True])).otherwise(lit([True]))
    sets = postings.select(
        struct(*_DOCUMENT_KEYS).alias("set"),
        struct("feed", "object_type").alias("element"),
        "size",
        is_large_set.alias("kind"),
        when(col("is_open"), candidate_kinds).otherwise(array()).alias("seeks"),
    )
    directions = [
        struct(
            col(f"set_{source}.document_id"),
            col(f"set_{target}.document_id").alias("similar_id"),
        )
        for source, target in ("ab", "ba")
    ]
    return find_overlapping_sets(sets, min_jaccard=min_similarity).select(
        "set_a.feed", inline(array(*directions)), col("jaccard").alias("similarity")
    )
