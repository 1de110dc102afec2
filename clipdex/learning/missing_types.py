"""Suggest types that the detector probably missed, based on similar documents.

Each document is assigned to a fixed number of buckets (the ``circles`` column): one for its feed
and one per MinHash of its types. Two documents share a MinHash bucket with probability equal to
their Jaccard similarity. A type's score is the sum of its relative frequencies in the document's
buckets. There are no pairwise comparisons, so the cost is linear in the number of postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from clipdex.operators.detections import filter_indexable
from clipdex.operators.joins import Lookup, join_lookup
from clipdex.operators.ordering import add_running_totals, top_n_per_group
from clipdex.operators.postings import POSTING_KEYS
from clipdex.sources.workspace import checkpoint

_SCORE_DECIMALS = 9
_RANKS_PER_PAGE = 1000
# The bucket containing all documents. It ranks types by popularity but does not affect scores.
_GLOBAL_BUCKET = 0

# Suggestion methods: the bucket-based model, and a popularity-only baseline for comparison.
MODEL = "model"
BASELINE = "baseline"


def hold_out_last_types(
    detections: DataFrame, min_types: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Split the postings into a training set and a held-out set.

    The last detected type is held out for each document with at least ``min_types`` types.
    """
    postings = checkpoint(
        filter_indexable(detections)
        .groupBy(*POSTING_KEYS)
        .agg(F.min("detection_id").alias("first_id"), F.min("feed").alias("feed"))
    )
    held_out_ids = (
        postings.groupBy("document_id")
        .agg(count("*").alias("types"), F.max("first_id").alias("hidden_id"))
        .filter(col("types") >= min_types)
    )
    flagged = checkpoint(
        join_lookup(postings, held_out_ids, ["document_id"], "left").select(
            *POSTING_KEYS,
            "feed",
            col("first_id").eqNullSafe(col("hidden_id")).alias("is_hidden"),
        )
    )
    is_held_out = col("is_hidden")
    return flagged.filter(~is_held_out).drop(is_held_out), flagged.filter(
        is_held_out
    ).select(*POSTING_KEYS)


def generate_candidates(
    postings: DataFrame, limit: int, num_hashes: int = 4, smoothing: int = 5
) -> DataFrame:
    """Return candidate missing types with a ``score`` and, for the most common, a ``popularity`` rank.

    Each bucket contributes at least its ``limit`` most frequent types that the document lacks.
    ``smoothing`` is added to each bucket's document count to down-weight very small buckets.
    """
    minhashes = (
        F.min(xxhash64(lit(seed), "object_type")) for seed in range(num_hashes)
    )
    documents = Lookup(
        postings.groupBy("document_id").agg(
            array(lit(_GLOBAL_BUCKET), xxhash64(F.min("feed")), *minhashes).alias(
                "circles"
            ),
            count("*").alias("types"),
            F.min("object_type").alias("first_type"),
        )
    )
    counts = (
        documents.join_to(postings, ["document_id"])
        .withColumn("circle", explode("circles"))
        .groupBy("circle", "object_type")
        .agg(
            count("*").alias("holders"),
            count_if(col("object_type") == col("first_type")).alias("documents"),
            lit(1).alias("rank"),
        )
    )
    order_by = [desc("holders"), "object_type"]
    ranked = add_running_totals(
        counts, ["circle"], order_by, ["rank", "documents"]
    ).select(
        "circle",
        col("running_rank").alias("rank"),
        "object_type",
        (col("holders") / (col("total_documents") + smoothing)).alias("share"),
    )
    is_global_bucket = col("circle") == _GLOBAL_BUCKET
    return (
        join_lookup(
            _generate_candidate_ranks(documents.rows, limit), ranked, ["circle", "rank"]
        )
        .unionByName(
            postings.withColumn("is_held", lit(True)), allowMissingColumns=True
        )
        .groupBy(*POSTING_KEYS)
        .agg(
            F.round(
                F.sum(when(~is_global_bucket, col("share"))), _SCORE_DECIMALS
            ).alias("score"),
            F.min(when(is_global_bucket, col("rank"))).alias("popularity"),
            count("is_held").alias("held"),
        )
        .filter(col("held") == 0)
        .drop("held")
    )


def suggest_types(postings: DataFrame, limit: int) -> DataFrame:
    """Return each document's top :func:`generate_candidates` per ``method`` (model and baseline)."""
    methods = when(col("popularity").isNull(), lit([MODEL])).otherwise(
        lit([MODEL, BASELINE])
    )
    order_by = [
        when(col("method") == MODEL, col("score")).desc_nulls_last(),
        asc_nulls_last("popularity"),
        "object_type",
    ]
    candidates = generate_candidates(postings, limit).withColumn(
        "method", explode(methods)
    )
    return top_n_per_group(
        candidates, ["document_id", "method"], order_by, limit
    ).select("method", "document_id", "place", "object_type")


def evaluate_recall(suggestions: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return one row with the number of held-out types and the recall of each method."""
    held_out_count = count_distinct("document_id")
    recall_cols = (
        try_divide(count_if(col("method") == method), held_out_count).alias(
            f"{method}_share"
        )
        for method in (MODEL, BASELINE)
    )
    return held_out.join(suggestions, list(POSTING_KEYS), "left").agg(
        held_out_count.alias("hidden_types"), *recall_cols
    )


def _generate_candidate_ranks(documents: DataFrame, limit: int) -> DataFrame:
    """Generate ranks 1 to k + ``limit`` for each bucket of a document with k types.

    At least ``limit`` of these ranks are not taken by the document's own types. Ranks are split
    into pages and repartitioned, so a document with very many types is spread across tasks.
    """
    max_rank = col("types") + limit
    page_end = least(col("page_start") + _RANKS_PER_PAGE - 1, max_rank)
    page_starts = sequence(lit(1), max_rank, lit(_RANKS_PER_PAGE))
    return (
        documents.withColumn("page_start", explode(page_starts))
        .repartition("document_id", "page_start")
        .withColumn("circle", explode("circles"))
        .withColumn("rank", explode(sequence("page_start", page_end)))
        .select("document_id", "circle", "rank")
    )
