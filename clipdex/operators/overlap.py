"""An exact set similarity join that avoids generating pairs from frequent elements.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A set that requires an overlap of ``n``
can exclude its ``n - 1`` most frequent elements from candidate generation and still find every
match through another element. The deferred elements are then verified for the remaining candidate
pairs only, so the counts are exact. Sets are stored as one row per element, regardless of size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)

from clipdex.operators.joins import Lookup, join_lookup
from clipdex.operators.ordering import top_n_per_group
from clipdex.sources.workspace import checkpoint

# The frequency above which an element is worth deferring, and the maximum deferred per set. Both
# only shift work between candidate generation and verification; neither changes the result.
_FREQUENT_ELEMENT_THRESHOLD = 24
_MAX_DEFERRED = 256

# Prevents floating-point error from rounding a product such as 0.1 * 30 up to the next integer.
_TOLERANCE_FACTOR = 1 - 1e-12


def set_fingerprint(column: str) -> Column:
    """Aggregate a group's distinct values into a 128-bit fingerprint without collecting them."""
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), column))) for seed in "ab")
    return concat_ws(":", *hashes)


def with_single_kind(members: DataFrame) -> DataFrame:
    """Assign all sets the same kind so that :func:`find_overlapping_sets` considers every pair."""
    return members.withColumns({"kind": lit(0), "seeks": lit([0])})


def find_overlapping_sets(
    members: DataFrame, min_overlap: int = 1, min_jaccard: float = 0.0
) -> DataFrame:
    """Return pairs of sets that meet both thresholds and where one targets the other's kind.

    ``members`` has distinct rows of ``set`` and ``element``, with the set's ``size``, its ``kind``
    and its target kinds in ``seeks``. Returns ``set_a``, ``size_a``, ``set_b``, ``size_b``,
    ``shared`` and ``jaccard``. Each pair appears once, with ``a`` targeting ``b``. If they target
    each other, ``a`` is the one that sorts first.
    """
    eligible_members = checkpoint(members.filter(col("size") >= min_overlap))
    frequencies = eligible_members.groupBy("element").agg(
        count("*").alias("holders"), bool_or(size("seeks") > 0).alias("is_sought")
    )
    shared_elements = frequencies.filter((col("holders") > 1) & col("is_sought")).drop(
        "is_sought"
    )
    shared_members = checkpoint(
        join_lookup(eligible_members, shared_elements, ["element"])
    )

    frequent_members = shared_members.filter(
        col("holders") > _FREQUENT_ELEMENT_THRESHOLD
    )
    required_overlap = greatest(
        lit(min_overlap), col("size") * min_jaccard * _TOLERANCE_FACTOR
    )
    deferred = Lookup(
        top_n_per_group(
            frequent_members, ["set"], [desc("holders"), "element"], _MAX_DEFERRED
        )
        .filter(col("place") < required_overlap)
        .groupBy("set")
        .agg(collect_list("element").alias("deferred"))
    )

    def meets_thresholds(overlap: Column) -> Column:
        return (overlap >= min_overlap) & (_jaccard(overlap) >= min_jaccard)

    # Both sets defer in the same order, so one set's deferred elements cover all uncounted overlap.
    max_overlap = least(
        col("met") + greatest("skipped_a", "skipped_b"), "size_a", "size_b"
    )
    candidates = _find_candidate_pairs(shared_members, deferred, min_jaccard).filter(
        meets_thresholds(max_overlap)
    )
    return (
        _count_deferred(checkpoint(candidates), deferred, frequent_members)
        .filter(meets_thresholds(col("shared")))
        .withColumn("jaccard", _jaccard(col("shared")))
    )


def _find_candidate_pairs(
    members: DataFrame, deferred: Lookup, min_jaccard: float
) -> DataFrame:
    """Return candidate pairs with ``met``, the number of shared elements neither set deferred."""
    deferred_elements = coalesce("deferred", array())
    prefixes = Lookup(
        deferred.join_to(members, ["set"], "left")
        .filter(~array_contains(deferred_elements, col("element")))
        .select(
            "element",
            "set",
            "size",
            size(deferred_elements).alias("skipped"),
            "kind",
            "seeks",
        )
    )
    columns_a, columns_b = (
        [f"{name}_{side}" for name in ("set", "size", "skipped")] for side in "ab"
    )
    probes = prefixes.rows.withColumn("seeks", explode("seeks"))
    return (
        prefixes.join_to(
            probes.toDF("element", *columns_a, "kind_a", "kind_b"),
            ["element", "kind_b"],
            names=["element", *columns_b, "kind_b", "seeks_b"],
        )
        .filter(
            ~array_contains("seeks_b", col("kind_a")) | (col("set_a") < col("set_b"))
        )
        .filter(least("size_a", "size_b") / greatest("size_a", "size_b") >= min_jaccard)
        .groupBy(*columns_a, *columns_b)
        .agg(count("*").alias("met"))
    )


def _count_deferred(
    pairs: DataFrame, deferred: Lookup, frequent_members: DataFrame
) -> DataFrame:
    """Compute ``shared`` as ``met`` plus the number of deferred elements present in both sets."""
    candidates = pairs
    for side in "ab":
        names = [f"set_{side}", f"deferred_{side}"]
        candidates = deferred.join_to(
            candidates, names[:1], "left", names, keyed_like=pairs
        )
    deferred_a, deferred_b = (coalesce(f"deferred_{side}", array()) for side in "ab")

    def build_probes(set_column: str, elements: Column) -> Column:
        return transform(
            elements,
            lambda element: struct(
                col(set_column).alias("set"), element.alias("element")
            ),
        )

    pair_columns = ["set_a", "size_a", "set_b", "size_b"]
    probes = candidates.select(
        *pair_columns,
        "met",
        inline_outer(
            concat(
                build_probes("set_b", deferred_a),
                build_probes("set_a", array_except(deferred_b, deferred_a)),
            )
        ),
    )
    # Neither side is an aggregate, so AQE handles skew from frequently probed elements.
    memberships = frequent_members.select("set", "element", "holders").hint("merge")
    return (
        probes.join(memberships, ["set", "element"], "left")
        .groupBy(*pair_columns)
        .agg((F.max("met") + count("holders")).alias("shared"))
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("size_a") + col("size_b") - overlap)
