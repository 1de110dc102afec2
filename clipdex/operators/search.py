"""Exact-match Boolean search for object types. Input postings may contain duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    lower,
    size,
    when,
)

from clipdex.operators.joins import Lookup, join_lookup
from clipdex.operators.matching import (
    to_term_postings,
    filter_to_query_terms,
    explode_clause_terms,
    match_clauses,
)
from clipdex.operators.ordering import (
    split_into_chunks,
    add_row_numbers,
    top_n_per_group,
)
from clipdex.operators.postings import POSTING_KEYS
from clipdex.sources.workspace import checkpoint

SEARCH_VERBS = ("search", "and", "or", "not")


def get_all_documents(postings: DataFrame) -> DataFrame:
    """Return the distinct document ids in the postings."""
    return postings.select("document_id").distinct()


def search_single(postings: DataFrame, object_type: str) -> DataFrame:
    """Return the documents that contain the given type."""
    return search_or(postings, [object_type])


def search_or(postings: DataFrame, object_types: Sequence[str]) -> DataFrame:
    """Return the documents that contain at least one of the given types."""
    return get_all_documents(postings.filter(_is_one_of(object_types)))


def search_and(postings: DataFrame, object_types: Sequence[str]) -> DataFrame:
    """Return the documents that contain all of the given types. An empty list matches nothing."""
    has_type_exprs = [
        bool_or(_is_one_of([term])) for term in dict.fromkeys(object_types)
    ]
    return (
        postings.filter(_is_one_of(object_types))
        .groupBy("document_id")
        .agg(array_min(array(lit(True), *has_type_exprs)).alias("holds_all"))
        .filter("holds_all")
        .select("document_id")
    )


def search_not(
    postings: DataFrame, include: Sequence[str], exclude: Sequence[str]
) -> DataFrame:
    """Return the documents that contain any included type and no excluded type.

    An empty ``include`` includes all documents.
    """
    if include:
        postings = postings.filter(_is_one_of([*include, *exclude]))
    return (
        postings.groupBy("document_id")
        .agg(bool_or(_is_one_of(exclude)).alias("is_excluded"))
        .filter(~col("is_excluded"))
        .select("document_id")
    )


def number_hits(hits: DataFrame) -> DataFrame:
    """Add a row number (``place``) ordered by document id, and the total ``hit_count``."""
    return add_row_numbers(hits, [], ["document_id"]).withColumnRenamed(
        "group_size", "hit_count"
    )


def clean_term_list(column: str) -> Column:
    """Remove nulls from an array of terms, treating a null array as empty."""
    return coalesce(array_compact(column), array())


def build_type_clauses(
    queries: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Build search clauses from ``verb``, ``include_types`` and ``exclude_types``.

    ``search`` requires its single term, ``and`` requires all terms, and ``or`` requires any term.
    ``not`` requires any included term, unless there are none, and is the only verb that applies
    exclusions. Queries that can never match, such as those with an unknown verb, are dropped.
    """
    verb = lower("verb")
    include = clean_term_list("include_types")
    terms = array_distinct(include)
    can_match = (
        ((verb == "search") & (size(include) == 1))
        | (verb.isin("and", "or") & (size(include) > 0))
        | (verb == "not")
    )
    min_matches = when(verb == "and", size(terms)).otherwise(least(size(terms), lit(1)))
    return queries.filter(can_match).select(
        *passthrough_cols,
        terms.alias("wanted"),
        when(verb == "not", clean_term_list("exclude_types"))
        .otherwise(array())
        .alias("unwanted"),
        min_matches.alias("needed"),
    )


def batch_search(
    queries: DataFrame, postings: DataFrame, by: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Return one row per query and matching ``document_id``. ``by`` lists the query key columns."""
    terms = Lookup(explode_clause_terms(build_type_clauses(queries, *by)))
    term_postings = filter_to_query_terms(
        to_term_postings(postings.select(*POSTING_KEYS)), terms
    ).distinct()
    return match_clauses(terms, term_postings, [*by, "document_id"]).drop("matched")


def watch_search(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the documents that match every query in a watch, with the watch's ``clause_count``."""
    watch_queries = queries.filter(col("watch_id").isNotNull())
    clause_count = count("*").alias("clause_count")
    match_counts = (
        batch_search(watch_queries, postings, by=["watch_id", "query_id"])
        .groupBy("watch_id", "document_id")
        .agg(clause_count)
    )
    full_matches = join_lookup(
        match_counts,
        watch_queries.groupBy("watch_id").agg(clause_count),
        ["watch_id", "clause_count"],
    )
    return full_matches.select("watch_id", "document_id", "clause_count")


def paginate_results(
    queries: DataFrame, postings: DataFrame, page_size: int = 100
) -> DataFrame:
    """Paginate each query's sorted hits. A query with no hits gets one empty page."""
    pages = split_into_chunks(
        batch_search(queries, postings), ["query_id"], "document_id", page_size
    )
    page = coalesce("chunk", array())
    chunk_no = col("chunk_no")
    first_pages = queries.select("query_id", lit(0).cast("bigint").alias("chunk_no"))
    return pages.join(first_pages, ["query_id", "chunk_no"], "full").select(
        "query_id",
        (chunk_no + 1).alias("page_no"),
        array_join(page, ",").alias("documents"),
        size(page).alias("page_hits"),
        coalesce("group_size", lit(0)).alias("total_hits"),
    )


def compute_facets(
    queries: DataFrame, postings: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the most frequent types in each query's hits, other than its ``include_types``."""
    postings = checkpoint(postings.select(*POSTING_KEYS).distinct())
    hits = Lookup(batch_search(queries, postings))
    query_types = queries.select(
        "query_id", explode("include_types").alias("object_type")
    )
    counts = (
        hits.join_to(postings, ["document_id"])
        .groupBy("query_id", "object_type")
        .agg(count("*").alias("document_count"))
        .join(query_types, ["query_id", "object_type"], "anti")
    )
    return (
        top_n_per_group(
            counts, ["query_id"], [desc("document_count"), "object_type"], limit
        )
        .join(
            hits.rows.groupBy("query_id").agg(count("*").alias("hit_count")), "query_id"
        )
        .select("query_id", "place", "object_type", "document_count", "hit_count")
    )


def _is_one_of(object_types: Sequence[str]) -> Column:
    return col("object_type").isin(list(object_types))
