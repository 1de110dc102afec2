"""Scalable Parquet storage for an index, and the full posting lists assembled from it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from clipdex.operators.postings import (
    concat_chunks,
    chunk_sorted_postings,
    sort_postings,
)
from clipdex.sources.tables import overwrite_table

# Suffixes appended to the index path to form the two table paths.
POSTINGS_SUFFIX = "_postings"
CHUNKS_SUFFIX = "_chunks"


@dataclass(frozen=True)
class StoredIndex:
    """Two Parquet tables: ``postings`` for search, and ``chunks`` of each sorted posting list.

    Row size is bounded in both. Only :meth:`lists` gathers a type's full list in a single task.
    """

    postings: DataFrame
    chunks: DataFrame

    @classmethod
    def write(
        cls, postings: DataFrame, path: str, sum_cols: Sequence[str] = ()
    ) -> StoredIndex:
        """Overwrite both tables, summing ``sum_cols`` per chunk.

        The distinct ``postings`` are read more than once, so they should be materialized or cheap
        to recompute.
        """
        table = overwrite_table(sort_postings(postings), path + POSTINGS_SUFFIX)
        return cls(
            table,
            overwrite_table(
                chunk_sorted_postings(table, sum_cols), path + CHUNKS_SUFFIX
            ),
        )

    def lists(
        self, formatter: Callable[[Column], Column] = lambda ids: ids
    ) -> DataFrame:
        """Return one row per type with its full posting list, which Spark limits to 2 GB.

        ``formatter`` is applied per chunk, so the final task only concatenates.
        """
        return concat_chunks(
            self.chunks.withColumn("documents", formatter(col("documents")))
        )
