"""Streaming jobs that incrementally index JSON lines and notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from clipdex.operators.postings import POSTING_KEYS
from clipdex.operators.records import parse_lines, extract_scored_pairs
from clipdex.operators.tally import QUARANTINE_SCHEMA, PostingCounts
from clipdex.operators.words import count_words
from clipdex.sources.batch_table import BatchTable, merge_by_key, latest
from clipdex.streaming.base import StreamJob, cached, is_new_group, with_batch_timestamp


class PostingStream(StreamJob):
    """Updates ``postings`` from JSON lines and routes schema-invalid records to ``quarantine``.

    Counts are summed in the table, so the stream is stateless.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.postings = BatchTable(
            spark,
            f"{folder}/postings",
            "object_type string, document_id string, instances bigint,"
            " first_landed_at timestamp_ntz",
            merge_by_key(POSTING_KEYS, instances=F.sum, first_landed_at=F.min),
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        counts = PostingCounts.of(rows, by=["landed_at"]).stored()
        updates = counts.postings().withColumnRenamed("landed_at", "first_landed_at")
        self.quarantine.commit(batch_id, counts.rejected())
        self.postings.commit(batch_id, self.postings.merge(updates))


class TypeStatsStream(StreamJob):
    """Maintains document count, instance count and mean confidence per type from JSON lines.

    A single stateful aggregation holds the running totals per type and tracks each posting, so a
    batch can count its new documents exactly without reading the stored table.
    """

    def __init__(self, spark: SparkSession, folder: str, min_confidence: float = 0.0):
        super().__init__(folder)
        self.min_confidence = min_confidence
        self.totals = BatchTable(
            spark,
            f"{folder}/totals",
            "object_type string, document_count bigint, total_instances bigint,"
            " avg_confidence double",
            merge_by_key(
                ["object_type"],
                document_count=F.sum,
                total_instances=latest,
                avg_confidence=latest,
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            with_batch_timestamp(
                extract_scored_pairs(parse_lines(stream), self.min_confidence)
            )
            .groupingSets([["object_type"], list(POSTING_KEYS)], *POSTING_KEYS)
            .agg(
                count("*").alias("instances"),
                avg("confidence").alias("mean"),
                is_new_group(),
            )
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        is_total = col("document_id").isNull()
        updates = rows.groupBy("object_type").agg(
            count_if(col("is_new") & ~is_total).alias("document_count"),
            F.max(when(is_total, col("instances"))).alias("total_instances"),
            F.max(when(is_total, col("mean"))).alias("avg_confidence"),
        )
        self.totals.commit(batch_id, updates)


class WordIndexStream(StreamJob):
    """Appends each incoming note's word counts to ``postings`` and updates ``vocabulary``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.postings = BatchTable(
            spark,
            f"{folder}/postings",
            "word string, note_id bigint, occurrences bigint",
            bucketed_by="word",
        )
        self.vocabulary = BatchTable(
            spark,
            f"{folder}/vocabulary",
            "word string, note_count bigint, occurrences bigint, first_noted_at timestamp_ntz",
            merge_by_key(
                ["word"], note_count=F.sum, occurrences=F.sum, first_noted_at=F.min
            ),
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        with cached(count_words(rows, "body", "note_id", "noted_at")) as counts:
            updates = counts.withColumns(
                {"note_count": lit(1), "first_noted_at": col("noted_at")}
            )
            self.postings.commit(batch_id, counts)
            self.vocabulary.commit(batch_id, self.vocabulary.merge(updates))
