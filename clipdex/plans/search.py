"""Archive searches: ad hoc queries, ``saved_queries`` and logged search calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clipdex.operators import calls, search, spelling
from clipdex.plans.archive import load_archive
from clipdex.sources.tables import read_table


def search_single(
    spark: SparkSession, data_dir: str, object_type: str = "person"
) -> DataFrame:
    """Return the documents that contain a type, sorted and numbered, with the total hit count."""
    return search.number_hits(
        search.search_single(_postings(spark, data_dir), object_type)
    )


def search_and(
    spark: SparkSession,
    data_dir: str,
    object_types: Sequence[str] = ("person", "vehicle"),
) -> DataFrame:
    """Return the documents that contain all of the given types."""
    return search.search_and(_postings(spark, data_dir), object_types)


def search_or(
    spark: SparkSession,
    data_dir: str,
    object_types: Sequence[str] = ("person", "door", "dumpster"),
) -> DataFrame:
    """Return the documents that contain any of the given types."""
    return search.search_or(_postings(spark, data_dir), object_types)


def search_not(
    spark: SparkSession,
    data_dir: str,
    include: Sequence[str] = ("person", "vehicle"),
    exclude: Sequence[str] = ("door",),
) -> DataFrame:
    """Return the documents that contain at least one included type and no excluded type."""
    return search.search_not(_postings(spark, data_dir), include, exclude)


def search_exclude_only(
    spark: SparkSession, data_dir: str, exclude: Sequence[str] = ("door",)
) -> DataFrame:
    """Return the documents that contain none of the given types."""
    return search.search_not(_postings(spark, data_dir), (), exclude)


def all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents listed in any index file."""
    return search.get_all_documents(_postings(spark, data_dir))


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching documents for each saved query."""
    return search.batch_search(
        _read_saved_queries(spark, data_dir), _postings(spark, data_dir)
    )


def search_result_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Sort, count and paginate the hits for each saved query."""
    queries = _read_saved_queries(spark, data_dir)
    return search.paginate_results(queries, _postings(spark, data_dir), page_size)


def watch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that match all saved queries in a watch."""
    return search.watch_search(
        _read_saved_queries(spark, data_dir), _postings(spark, data_dir)
    )


def search_facets(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Compute facets for refining each saved query: the most common other types in its hits."""
    return search.compute_facets(
        _read_saved_queries(spark, data_dir), _postings(spark, data_dir), limit
    )


def parse_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged prompt line into a verb and its lists of types."""
    prompt_lines = read_table(spark, data_dir, "prompt_lines")
    return calls.parse_commands(prompt_lines.select("prompt_id", "raw_line").distinct())


def search_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged search call against the index file it references."""
    search_calls = read_table(spark, data_dir, "search_calls")
    return calls.answer_calls(search_calls, load_archive(spark, data_dir))


def search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each interactive command against the index file that its call loaded."""
    return calls.answer_sessions(
        *_read_search_log(spark, data_dir), load_archive(spark, data_dir)
    )


def search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the searched terms and how often each is missing from the queried index file."""
    term_counts = calls.count_searched_terms(
        *_read_search_log(spark, data_dir), load_archive(spark, data_dir)
    )
    return calls.aggregate_search_demand(term_counts)


def term_suggestions(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """For each searched term missing from an index file, suggest the closest types in that file."""
    archive = load_archive(spark, data_dir).stored()
    term_counts = calls.count_searched_terms(
        *_read_search_log(spark, data_dir), archive
    )
    return spelling.suggest_types(term_counts.filter("is_miss"), archive, limit)


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_archive(spark, data_dir).postings()


def _read_saved_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_queries")


def _read_search_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_calls"), read_table(
        spark, data_dir, "prompt_lines"
    )
