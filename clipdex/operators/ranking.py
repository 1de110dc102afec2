"""Rank the hits of boolean queries by relevance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log,
    when,
)

from clipdex.operators.detections import filter_indexable
from clipdex.operators.joins import Lookup
from clipdex.operators.matching import (
    ANY_TERM,
    to_term_postings,
    filter_to_query_terms,
    explode_clause_terms,
    match_clauses,
)
from clipdex.operators.ordering import top_n_per_group
from clipdex.operators.search import build_type_clauses
from clipdex.operators.words import build_word_clauses, count_words
from clipdex.sources.workspace import checkpoint

# Standard BM25 term frequency saturation and length normalization (Robertson and Zaragoza, 2009).
_K1 = 1.2
_B = 0.75

# Round scores before comparing them so that floating-point summation order cannot break ties.
_SCORE_DECIMALS = 6


def rank_documents(
    queries: DataFrame, detections: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each saved query's top hits by TF-IDF, favouring many objects of rare query types."""
    terms = explode_clause_terms(build_type_clauses(queries, "query_id"))
    # Only detections of explicitly queried types are counted, so only they need deduplication.
    detection_id = when(col("term") != ANY_TERM, col("detection_id"))
    postings = checkpoint(
        _filter_to_query_terms_or_any(
            to_term_postings(filter_indexable(detections)), terms
        )
        .groupBy("term", "document_id")
        .agg(count_distinct(detection_id).alias("occurrences"))
    )
    document_count = _aggregate_collection(postings, count("*"))
    tf_idf = (1 + log("occurrences")) * log(document_count / col("holders"))
    return _rank_hits(terms, postings, "document_id", tf_idf, limit)


def rank_texts(
    queries: DataFrame,
    texts: DataFrame,
    text_column: str,
    id_column: str,
    limit: int = 10,
) -> DataFrame:
    """Return each text query's top hits by BM25."""
    terms = explode_clause_terms(build_word_clauses(queries).filter(col("needed") > 0))
    posting_terms = when(col("is_first"), array("word", lit(ANY_TERM))).otherwise(
        array("word")
    )
    term_counts = count_words(texts, text_column, id_column).select(
        id_column, "occurrences", "text_length", explode(posting_terms).alias("term")
    )
    postings = checkpoint(_filter_to_query_terms_or_any(term_counts, terms))
    doc_freq = col("holders")
    term_freq = col("occurrences")
    text_count = _aggregate_collection(postings, count("*"))
    idf = log(1 + (text_count - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = col("text_length") / _aggregate_collection(
        postings, avg("text_length")
    )
    saturated_tf = (
        (_K1 + 1) * term_freq / (term_freq + _K1 * (1 - _B + _B * relative_length))
    )
    return _rank_hits(terms, postings, id_column, idf * saturated_tf, limit)


def _filter_to_query_terms_or_any(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Keep postings for the query terms and for ANY_TERM, which provides collection statistics."""
    terms_with_wildcard = terms.select(
        explode(array("term", lit(ANY_TERM))).alias("term")
    )
    return filter_to_query_terms(postings, Lookup(terms_with_wildcard))


def _aggregate_collection(postings: DataFrame, aggregate: Column) -> Column:
    return postings.filter(col("term") == ANY_TERM).agg(aggregate).scalar()


def _rank_hits(
    terms: DataFrame, postings: DataFrame, id_column: str, weight: Column, limit: int
) -> DataFrame:
    """Rank hits by the summed weight of their wanted terms.

    ``weight`` may reference ``holders``, the term's document frequency.
    """
    doc_freqs = postings.groupBy("term").agg(count("*").alias("holders"))
    score = F.sum(when(col("is_wanted"), weight).otherwise(0.0)).alias("score")
    hits = match_clauses(
        Lookup(terms.join(doc_freqs, "term")), postings, ["query_id", id_column], score
    )
    order = [F.round("score", _SCORE_DECIMALS).desc(), id_column]
    return top_n_per_group(hits, ["query_id"], order, limit).select(
        "query_id", "place", id_column, "score"
    )
