"""Queries over free text: the ``documents`` collection and the ``clip_notes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, size

from clipdex.functions.confidence import meets_threshold
from clipdex.jobs.word_index import WordIndex, index_texts
from clipdex.operators import detections, ranking, words
from clipdex.operators.joins import join_lookup
from clipdex.sources.buckets import write_bucketed_table
from clipdex.sources.tables import read_table
from clipdex.sources.workspace import new_temp_path


def build_word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the word index of ``documents`` in blocks and return each word's posting list."""
    path = output_dir or new_temp_path(spark, "words")
    blocks = index_texts(
        read_table(spark, data_dir, "documents"), "text", "doc_id", path
    )
    return words.build_word_posting_lists(blocks)


def word_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts and IDF over ``documents``, for term weighting and stop word lists."""
    return words.compute_word_statistics(
        read_table(spark, data_dir, "documents"), "text"
    )


def word_lookup(
    spark: SparkSession,
    data_dir: str,
    word: str = "Spark",
    output_dir: str | None = None,
) -> DataFrame:
    """Write a word index of the notes, then look up one word without rescanning the notes."""
    word_counts = words.count_words(_read_notes(spark, data_dir), "body", "note_id")
    path = output_dir or new_temp_path(spark, "note-words")
    write_bucketed_table(
        word_counts.select("word", "note_id", "occurrences"), path, "word"
    )
    return WordIndex(spark, path).lookup(word)


def word_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each word in each note."""
    return words.extract_word_positions(
        _read_notes(spark, data_dir), "body", "note_id"
    ).select(
        "word",
        "note_id",
        size("positions").cast("bigint").alias("occurrences"),
        array_join("positions", ",").alias("positions"),
    )


def word_boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes with any query word and no excluded word, flagging those with all query words."""
    notes = _read_notes(spark, data_dir)
    return words.boolean_search(
        _read_word_queries(spark, data_dir), notes, "body", "note_id"
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the notes that contain each query's words consecutively and in order."""
    positions = words.extract_word_positions(
        _read_notes(spark, data_dir), "body", "note_id"
    )
    return words.phrase_search(
        _read_word_queries(spark, data_dir), positions, "note_id"
    )


def prefix_search(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Suggest completions for each query's last word, ranked by note count."""
    postings = words.build_word_postings(_read_notes(spark, data_dir), "body")
    completions = words.suggest_completions(
        _read_word_queries(spark, data_dir), postings, limit
    )
    return completions.withColumnRenamed("text_count", "note_count")


def ranked_word_search(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top notes for each query, ranked by BM25."""
    notes = _read_notes(spark, data_dir)
    return ranking.rank_texts(
        _read_word_queries(spark, data_dir), notes, "body", "note_id", limit
    )


def objects_and_words_search(
    spark: SparkSession,
    data_dir: str,
    object_type: str = "person",
    min_confidence: float = 0.5,
) -> DataFrame:
    """Find clips that contain the given type and have a note matching all words of a query."""
    matching_detections = detections.filter_indexable(
        read_table(spark, data_dir, "detections")
    ).filter(
        (col("object_type") == object_type)
        & meets_threshold(col("confidence"), min_confidence)
    )
    detection_counts = (
        detections.deduplicate_detections(matching_detections, "document_id")
        .groupBy("document_id")
        .agg(count("*").alias("sightings"))
    )
    # Join first to avoid tokenizing the notes of clips with no matching detection.
    notes = join_lookup(_read_notes(spark, data_dir), detection_counts, ["document_id"])
    matching_notes = words.all_words_search(
        _read_word_queries(spark, data_dir),
        notes,
        "body",
        "note_id",
        "document_id",
        "sightings",
    )
    return matching_notes.groupBy("query_id", "document_id").agg(
        count("*").alias("note_count"), F.max("sightings").alias("sightings")
    )


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clip_notes")


def _read_word_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_queries")
