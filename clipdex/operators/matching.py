"""Evaluate a table of boolean queries with one join and one aggregation.

Single-term, AND, OR and NOT searches over object types or words share one form: a document
matches if it contains at least ``needed`` of the ``wanted`` terms and none of the ``unwanted``.
A table of these *clauses* is exploded to one row per term and joined to *postings*, which map each
``term`` to the documents that contain it.

A clause with no required terms starts from all documents. Every document contains the wildcard
term :data:`ANY_TERM`, so these clauses can use the same equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_remove,
    array_union,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    when,
)

from clipdex.operators.joins import Lookup
from clipdex.sources.workspace import checkpoint

# Object types and words are never empty, so the empty string is safe to use as a wildcard.
ANY_TERM = ""


def explode_clause_terms(clauses: DataFrame) -> DataFrame:
    """Explode ``wanted`` and ``unwanted`` into rows of ``term``, ``is_wanted``, ``is_unwanted``."""
    explicit_terms = array_remove(array_union("wanted", "unwanted"), ANY_TERM)
    terms = when(col("needed") == 0, array_append(explicit_terms, ANY_TERM)).otherwise(
        explicit_terms
    )
    term = col("term")
    return (
        clauses.withColumn("term", explode(terms))
        .withColumns(
            {
                f"is_{role}": (term != ANY_TERM) & array_contains(role, term)
                for role in ("wanted", "unwanted")
            }
        )
        .drop("wanted", "unwanted")
    )


def to_term_postings(postings: DataFrame) -> DataFrame:
    """Replace ``object_type`` with ``term`` and add an ANY_TERM row for each posting."""
    term = explode(array("object_type", lit(ANY_TERM)))
    return postings.withColumn("term", term).drop("object_type")


def filter_to_query_terms(
    postings: DataFrame, terms: Lookup, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep only postings whose term appears in a clause, to avoid shuffling the rest."""
    keys = [*scope, "term"]
    term_lookup = (
        terms if terms.is_small else Lookup(terms.rows.select(*keys).distinct())
    )
    return term_lookup.join_to(postings, keys, "semi")


def match_clauses(
    terms: Lookup,
    postings: DataFrame,
    group_keys: Sequence[str],
    *aggregates: Column,
    scope: Sequence[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Return one row per clause and matching document, identified by ``group_keys``.

    ``postings`` has one row per document and term, filtered by :func:`filter_to_query_terms`.
    ``scope`` lists additional join keys, and ``condition`` filters the joined rows. Each result
    has the number of wanted terms ``matched`` and the ``aggregates`` over its joined rows.
    """
    if terms.is_small:
        # A document joins each term row at most once, so even the largest fits in one task.
        # Repartition before the join to avoid shuffling the much larger join output.
        postings = postings.repartition(
            *(key for key in group_keys if key in postings.columns)
        )
    else:
        postings = checkpoint(postings)
    joined = terms.join_to(postings, [*scope, "term"])
    if condition is not None:
        joined = joined.filter(condition)
    return (
        joined.groupBy(*group_keys, "needed")
        .agg(
            count_if("is_wanted").alias("matched"),
            bool_or("is_unwanted").alias("is_excluded"),
            *aggregates,
        )
        .filter((col("matched") >= col("needed")) & ~col("is_excluded"))
        .drop("needed", "is_excluded")
    )
