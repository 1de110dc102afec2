"""Build inverted word indexes from tables or text files, and search them without the source text.

Every format is Parquet, bucketed and sorted by word, so a search reads only the buckets of its
query terms and skips most of their row groups.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    explode,
    first,
    lit,
)

from clipdex.functions.text import tokenize_words
from clipdex.jobs.build import check_paths
from clipdex.operators.joins import Lookup
from clipdex.operators.matching import (
    ANY_TERM,
    filter_to_query_terms,
    explode_clause_terms,
    match_clauses,
)
from clipdex.operators.search import SEARCH_VERBS, build_type_clauses
from clipdex.operators.words import build_word_blocks, count_words
from clipdex.sources.buckets import (
    collect_key_hashes,
    read_buckets,
    write_bucketed_table,
)
from clipdex.sources.filesystem import exists
from clipdex.sources.text_files import read_numbered_lines
from clipdex.streaming.indexing import WordIndexStream

# Maximum distinct query words to collect and push down as a scan filter. Above this, use a join.
_MAX_PUSHDOWN_WORDS = 1000


def index_texts(texts: DataFrame, text_col: str, id_col: str, path: str) -> DataFrame:
    """Overwrite the index at ``path`` with the output of :func:`build_word_blocks`, and return it."""
    return write_bucketed_table(
        build_word_blocks(texts, text_col, id_col), path, "word"
    )


def index_text_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Index a file, folder or glob with one document per line, overwriting any existing index.

    Returns the stored rows: ``word``, ``file_name``, ``line_no`` (1-based) and ``occurrences``.
    """
    check_paths(spark, input_path, [output_path])
    line_keys = ["file_name", "line_no"]
    counts = count_words(read_numbered_lines(spark, input_path), "raw_line", *line_keys)
    return write_bucketed_table(
        counts.select("word", *line_keys, "occurrences"), output_path, "word"
    )


class WordIndex:
    """An index written by :func:`index_texts`, :func:`index_text_files` or ``WordIndexStream``.

    The document key is, respectively, ``text_id``, (``file_name``, ``line_no``) or ``note_id``.
    Searches are read-only and scan only the index.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        stream = WordIndexStream(spark, path)
        self._streamed = (
            stream.postings if exists(spark, stream.progress_folder) else None
        )

    def postings(self, hashes: Collection[int] | None = None) -> DataFrame:
        """Return one row per ``word`` and document.

        Pass ``hashes`` from :func:`collect_key_hashes` to read only the matching buckets.
        """
        if self._streamed:
            return self._streamed.read(hashes=hashes)
        df = read_buckets(self._spark, self._path, hashes)
        if "ids" in df.columns:
            return df.select("word", explode("ids").alias("text_id"))
        return df

    def lookup(self, word: str) -> DataFrame:
        """Return the documents containing ``word``, with ``occurrences`` if the index has them."""
        query = self._spark.range(1).select(
            array_join(tokenize_words(lit(word)), " ").alias("word")
        )
        hashes, normalized_word = query.agg(
            collect_key_hashes("word"), first("word")
        ).first()
        return self.postings(hashes).filter(col("word") == normalized_word).drop("word")

    def search(
        self, queries: DataFrame, modes: Sequence[str] = SEARCH_VERBS
    ) -> DataFrame:
        """Return the matching documents for each ``query_id`` and ``search_mode``.

        ``search`` matches the single word in ``query_text``, ``and`` all its words, and ``or`` any.
        ``not`` matches any of them (or any word at all if none is given) and excludes documents
        that contain a word from ``excluded_text``.
        """
        requests = queries.select(
            "query_id",
            explode(lit(list(modes))).alias("verb"),
            array_distinct(tokenize_words("query_text")).alias("include_types"),
            tokenize_words("excluded_text").alias("exclude_types"),
        )
        query_keys = ["query_id", "search_mode"]
        terms = Lookup(
            explode_clause_terms(
                build_type_clauses(
                    requests, query_keys[0], col("verb").alias(query_keys[1])
                )
            ),
            hashes=collect_key_hashes("term"),
            starts_from_all=bool_or(col("term") == ANY_TERM),
        )
        postings = self._holdings(terms.figures["hashes"])
        pushdown_terms = (
            terms.rows.select("term").distinct().take(_MAX_PUSHDOWN_WORDS + 1)
        )
        if len(pushdown_terms) <= _MAX_PUSHDOWN_WORDS:
            postings = postings.filter(
                col("term").isin([row.term for row in pushdown_terms])
            )
        else:
            postings = filter_to_query_terms(postings, terms)
        if terms.figures["starts_from_all"]:
            wildcard_postings = (
                self._holdings(None).withColumn("term", lit(ANY_TERM)).distinct()
            )
            postings = postings.unionByName(wildcard_postings)
        return match_clauses(
            terms, postings, [*query_keys, *postings.drop("term").columns]
        ).drop("matched")

    def _holdings(self, hashes: Collection[int] | None) -> DataFrame:
        return (
            self.postings(hashes).drop("occurrences").withColumnRenamed("word", "term")
        )
