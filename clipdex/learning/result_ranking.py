"""Rank search hits by the predicted probability that the clip matches the query.

A hit is irrelevant if its detections are false positives. A model trained on review labels predicts
whether a posting is a true positive from its confidences and counts. A hit's score is the
probability that all of its postings are true positives (AND queries) or at least one is (others).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    log,
    product,
    try_divide,
    when,
    zeroifnull,
)

from clipdex.learning.labels import split_labels
from clipdex.learning.logistic import fit_probability
from clipdex.operators.detections import deduplicate_detections, filter_indexable
from clipdex.operators.joins import Lookup, join_lookup
from clipdex.operators.matching import (
    to_term_postings,
    filter_to_query_terms,
    explode_clause_terms,
    match_clauses,
)
from clipdex.operators.ordering import add_row_numbers
from clipdex.operators.postings import POSTING_KEYS
from clipdex.operators.search import build_type_clauses
from clipdex.sources.workspace import checkpoint

# Review labels can be wrong, so the model's prediction acts as a prior with the weight of one label.
_MODEL_PRIOR_WEIGHT = 1.0

_SCORE_DECIMALS = 9
_AUC_DECIMALS = 3


def score_postings(
    detections: DataFrame, reviews: DataFrame, held_out_from: str
) -> DataFrame:
    """Estimate each posting's ``probability`` of being a true positive.

    ``predicted`` is the output of a model trained on reviews before ``held_out_from``;
    ``probability`` combines it with the posting's own review labels. ``best_confidence`` and
    ``test_label`` are included for :func:`held_out_auc`.
    """
    valid_confidence = when(col("confidence").between(0, 1), col("confidence"))

    def majority_vote(label_col: str) -> Column:
        return (avg(col(label_col).cast("double")) >= 0.5).alias(label_col)

    postings = checkpoint(
        deduplicate_detections(
            filter_indexable(detections), *POSTING_KEYS, "confidence"
        )
        .join(split_labels(reviews, held_out_from), "detection_id", "left")
        .groupBy(*POSTING_KEYS)
        .agg(
            count("*").alias("instances"),
            zeroifnull(F.max(valid_confidence)).alias("best_confidence"),
            zeroifnull(avg(valid_confidence)).alias("mean_confidence"),
            (count(valid_confidence) == 0).alias("is_unrated"),
            count("label").alias("verdicts"),
            count_if("label").alias("confirmed"),
            majority_vote("train_label"),
            majority_vote("test_label"),
        )
    )
    type_stats = postings.groupBy("object_type").agg(
        count("*").alias("type_size"), avg("mean_confidence").alias("type_confidence")
    )
    enriched = join_lookup(postings, type_stats, ["object_type"])
    features = [
        *map(
            col, ("best_confidence", "mean_confidence", "is_unrated", "type_confidence")
        ),
        *map(log, ("instances", "type_size")),
        col("instances") == 1,
    ]
    predicted = fit_probability(
        enriched, features, col("train_label"), col("best_confidence")
    )
    positive_votes = col("confirmed") + _MODEL_PRIOR_WEIGHT * col("predicted")
    return enriched.withColumn("predicted", predicted).select(
        *POSTING_KEYS,
        (positive_votes / (col("verdicts") + _MODEL_PRIOR_WEIGHT)).alias("probability"),
        "predicted",
        "best_confidence",
        "test_label",
    )


def rank_hits(queries: DataFrame, scored_postings: DataFrame) -> DataFrame:
    """Return each saved query's hits with their ``score`` and rank (``place``) by descending score.

    A query with no type filter scores a document by its highest-probability posting.
    """
    terms = Lookup(explode_clause_terms(build_type_clauses(queries, "query_id")))
    term_postings = (
        filter_to_query_terms(to_term_postings(scored_postings), terms)
        .groupBy("term", "document_id")
        .agg(F.max("probability").alias("probability"))
    )
    prob_all = product("probability")
    prob_none = product(1 - col("probability"))
    score = when(F.max("needed") > 1, prob_all).otherwise(1 - prob_none)
    hits = match_clauses(
        terms,
        term_postings,
        ["query_id", "document_id"],
        F.round(score, _SCORE_DECIMALS).alias("score"),
    )
    return add_row_numbers(hits, ["query_id"], [desc("score"), "document_id"]).select(
        "query_id", "place", "document_id", "score"
    )


def held_out_auc(scored_postings: DataFrame) -> DataFrame:
    """Compute the held-out ROC AUC of the model and of the ``best_confidence`` baseline.

    Scores are rounded into about 1,000 bins, which bounds the size of each method's window.
    """
    is_positive = col("test_label")
    score_bins = (
        scored_postings.filter(is_positive.isNotNull())
        .unpivot("test_label", ["predicted", "best_confidence"], "method", "score")
        .groupBy("method", F.round("score", _AUC_DECIMALS).alias("step"))
        .agg(
            count_if(is_positive).alias("real"), count_if(~is_positive).alias("unreal")
        )
    )
    positives = col("real").cast("double")
    negatives = col("unreal").cast("double")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("method").orderBy("step"))
        - negatives / 2
    )
    return (
        score_bins.withColumn("wins", positives * negatives_below)
        .groupBy("method")
        .agg(
            F.sum(col("real") + col("unreal")).alias("test_postings"),
            try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias("auc"),
        )
    )
