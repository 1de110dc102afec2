"""Co-occurrence analysis of object types across documents. Input postings must be distinct."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    size,
    sort_array,
)

from clipdex.operators.graph import connected_components
from clipdex.operators.joins import join_lookup
from clipdex.operators.overlap import (
    with_single_kind,
    find_overlapping_sets,
    set_fingerprint,
)
from clipdex.sources.workspace import checkpoint, save_step


def compute_type_overlaps(
    postings: DataFrame, sizes: DataFrame, min_shared: int, min_jaccard: float = 0.0
) -> DataFrame:
    """Run :func:`find_overlapping_sets` on the document sets of the types in ``sizes``."""
    members = join_lookup(postings, sizes, ["object_type"]).select(
        col("object_type").alias("set"), col("document_id").alias("element"), "size"
    )
    return find_overlapping_sets(with_single_kind(members), min_shared, min_jaccard)


def compute_cooccurrence(postings: DataFrame, min_documents: int = 5) -> DataFrame:
    """Compute Jaccard similarity and lift for type pairs sharing at least ``min_documents``."""
    postings = checkpoint(postings)
    total_documents = postings.agg(count_distinct("document_id")).scalar()
    size_product = col("size_a").cast("double") * col("size_b")
    sizes = postings.groupBy("object_type").agg(count("*").alias("size"))
    return compute_type_overlaps(postings, sizes, min_documents).select(
        least("set_a", "set_b").alias("type_a"),
        greatest("set_a", "set_b").alias("type_b"),
        col("shared").alias("both_count"),
        "jaccard",
        (col("shared").cast("double") * total_documents / size_product).alias("lift"),
    )


def type_groups(
    postings: DataFrame, min_documents: int = 2, min_jaccard: float = 0.1
) -> DataFrame:
    """Group overlapping types into connected components, each named after its smallest type.

    Types with identical document sets have identical overlaps, so only one representative is
    compared. This avoids an all-pairs comparison for clips that share thousands of types.
    """
    postings = checkpoint(postings)
    types = save_step(
        postings.groupBy("object_type").agg(
            count("*").alias("size"), set_fingerprint("document_id").alias("documents")
        )
    )
    representatives = save_step(
        types.filter(col("size") >= min_documents)
        .groupBy("documents", "size")
        .agg(F.min("object_type").alias("node"), count("*").alias("types"))
    )
    set_sizes = representatives.select(col("node").alias("object_type"), "size")
    edges = compute_type_overlaps(
        postings, set_sizes, min_documents, min_jaccard
    ).select("set_a", "set_b")
    labeled = save_step(
        representatives.join(connected_components(edges), "node", "left").select(
            "documents", "types", coalesce("root", "node").alias("group_name")
        )
    )
    group_sizes = save_step(
        labeled.groupBy("group_name").agg(F.sum("types").alias("group_size"))
    )
    return types.join(
        labeled.join(group_sizes, "group_name"), "documents", "left"
    ).select(
        "object_type",
        coalesce("group_name", "object_type").alias("group_name"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_frequent_type_sets(
    postings: DataFrame,
    min_documents: int = 5,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Mine frequent itemsets of object types with parallel FP-growth.

    Infrequent types are dropped first. At most (mean types per document / ``min_support``) types
    are frequent regardless of data volume, which bounds the basket size of every document.
    """
    postings = checkpoint(postings)
    total_documents = postings.select("document_id").distinct().count()
    min_count = max(min_documents, math.ceil(total_documents * min_support))
    frequent_types = (
        postings.groupBy("object_type").count().filter(col("count") >= min_count)
    )
    baskets = checkpoint(
        join_lookup(postings, frequent_types, ["object_type"], "semi")
        .groupBy("document_id")
        .agg(collect_list("object_type").alias("items"))
        .select("items")
    )
    # FP-growth takes a support fraction and rounds the count up; subtract 0.5 to keep it exact.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(baskets.count(), min_count),
        numPartitions=postings.sparkSession.sparkContext.defaultParallelism,
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        array_join(sort_array("items"), " & ").alias("type_set"),
        size("items").alias("set_size"),
        col("freq").alias("document_count"),
    )
