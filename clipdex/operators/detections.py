"""Index and search detections, which arrive as one row per object with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnan,
    last,
    lit,
    struct,
    transform,
    zeroifnull,
)

from clipdex.functions.confidence import to_index_precision, meets_threshold
from clipdex.functions.times import MICROS_PER_SECOND, epoch_micros, time_bucket_start
from clipdex.operators.joins import Lookup, join_lookup
from clipdex.operators.matching import (
    to_term_postings,
    filter_to_query_terms,
    explode_clause_terms,
    match_clauses,
)
from clipdex.operators.ordering import top_n_per_group
from clipdex.operators.postings import POSTING_KEYS
from clipdex.operators.records import UNKNOWN_DOCUMENT
from clipdex.operators.search import build_type_clauses


def filter_indexable(detections: DataFrame) -> DataFrame:
    """Keep detections with a non-null document id and a non-empty object type."""
    return detections.filter(
        col("document_id").isNotNull() & (col("object_type") != "")
    )


def filter_valid_confidence(detections: DataFrame) -> DataFrame:
    """Keep detections that pass :func:`filter_indexable` and have a confidence in [0, 1]."""
    return filter_indexable(detections).filter(col("confidence").between(0, 1))


def deduplicate_detections(detections: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``detection_id`` and ``columns``, dropping duplicates caused by redelivery."""
    return detections.select("detection_id", *columns).distinct()


def get_distinct_postings(detections: DataFrame) -> DataFrame:
    """Return the distinct type-document pairs, regardless of confidence."""
    return filter_indexable(detections).select(*POSTING_KEYS).distinct()


def scored_postings(detections: DataFrame, min_confidence: float) -> DataFrame:
    """Build postings with ``instances`` and ``confidence_sum``, using the rules for JSON records.

    A null document id defaults to ``unknown`` and a null confidence to 0.
    """
    filtered = detections.withColumns(
        {
            "document_id": coalesce("document_id", lit(UNKNOWN_DOCUMENT)),
            "confidence": zeroifnull("confidence"),
        }
    ).filter(
        (col("object_type") != "") & meets_threshold(col("confidence"), min_confidence)
    )
    return (
        deduplicate_detections(filtered, *POSTING_KEYS, "confidence")
        .groupBy(*POSTING_KEYS)
        .agg(
            count("*").alias("instances"),
            F.sum(to_index_precision(col("confidence"))).alias("confidence_sum"),
        )
    )


def get_terms_with_thresholds(queries: DataFrame) -> DataFrame:
    """Return the terms of saved queries with each query's ``min_confidence`` (default 0)."""
    threshold = zeroifnull("min_confidence").alias("min_confidence")
    return explode_clause_terms(build_type_clauses(queries, "query_id", threshold))


def threshold_search(queries: DataFrame, detections: DataFrame) -> DataFrame:
    """Evaluate each query as if the index had been built with that query's confidence threshold.

    A single pass covers all thresholds because only a posting's maximum confidence matters.
    """
    terms = Lookup(get_terms_with_thresholds(queries))
    postings = (
        filter_to_query_terms(
            to_term_postings(filter_indexable(detections).filter(~isnan("confidence"))),
            terms,
        )
        .groupBy("term", "document_id")
        .agg(F.max(zeroifnull("confidence")).alias("confidence"))
    )
    confidence_filter = meets_threshold(col("confidence"), col("min_confidence"))
    return match_clauses(
        terms, postings, ["query_id", "document_id"], condition=confidence_filter
    ).drop("matched")


def get_top_examples(detections: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top documents per type, ranked by maximum confidence, then detection count."""
    postings = (
        deduplicate_detections(
            filter_valid_confidence(detections), *POSTING_KEYS, "confidence"
        )
        .groupBy(*POSTING_KEYS)
        .agg(
            F.max("confidence").alias("best_confidence"), count("*").alias("instances")
        )
    )
    order = [desc("best_confidence"), desc("instances"), "document_id"]
    return top_n_per_group(postings, ["object_type"], order, limit).select(
        "object_type", "place", "document_id", "best_confidence", "instances"
    )


def find_nearest_detections(
    detections: DataFrame, object_type: str, partner_type: str, within_seconds: int
) -> DataFrame:
    """Match each ``object_type`` detection to the ``partner_type`` detection nearest in time.

    Both must be in the same document. Returns ``detection_id``, ``document_id``, ``partner_id``
    and ``gap_micros``, which is negative if the partner is earlier. Ties go to the smallest id.

    Timestamps are bucketed by the maximum gap, and partners are replicated to both adjacent
    buckets. A window over each bucket's distinct timestamps then finds the nearest partner,
    avoiding a row explosion for long recordings or many detections with the same timestamp.
    """
    max_gap_micros = within_seconds * MICROS_PER_SECOND
    bucket_size = max(max_gap_micros, 1)
    timestamped = filter_indexable(detections).filter(col("seen_at").isNotNull())
    timestamped = timestamped.withColumn("moment", epoch_micros(col("seen_at")))
    source_detections = timestamped.filter(col("object_type") == object_type)
    bucket = time_bucket_start(col("moment"), bucket_size)
    partners = (
        timestamped.filter(col("object_type") == partner_type)
        .groupBy("document_id", "moment")
        .agg(struct("moment", F.min("detection_id").alias("id")).alias("partner"))
        .withColumn(
            "slot", explode(array(bucket - bucket_size, bucket, bucket + bucket_size))
        )
    )
    timestamps = source_detections.select(
        "document_id", "moment", bucket.alias("slot")
    ).distinct()

    def last_partner(sort_order: Column) -> Column:
        window = (
            Window.partitionBy("document_id", "slot")
            .orderBy(sort_order, col("partner").isNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return last("partner", ignorenulls=True).over(window)

    def make_distance_key(partner: Column) -> Column:
        gap = partner["moment"] - col("moment")
        return struct(
            F.abs(gap).alias("distance"),
            partner["id"].alias("partner_id"),
            gap.alias("gap_micros"),
        )

    nearest = (
        timestamps.unionByName(partners, allowMissingColumns=True)
        .withColumn(
            "sides", array(last_partner(asc("moment")), last_partner(desc("moment")))
        )
        .filter(col("partner").isNull())
        .withColumn(
            "nearest", array_min(transform(array_compact("sides"), make_distance_key))
        )
        .filter(col("nearest.distance") <= max_gap_micros)
        .select("document_id", "moment", "nearest.partner_id", "nearest.gap_micros")
    )
    join_keys = ["document_id", "moment"]
    return join_lookup(
        deduplicate_detections(source_detections, *join_keys), nearest, join_keys
    ).select("detection_id", "document_id", "partner_id", "gap_micros")
