"""Streaming search: match incoming documents against static queries, and vice versa."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lower, size, when, zeroifnull

from clipdex.functions.confidence import meets_threshold
from clipdex.operators.archive import Archive
from clipdex.operators.calls import MISSING_FILE, build_call_requests, find_request_hits
from clipdex.operators.detections import filter_indexable, get_terms_with_thresholds
from clipdex.operators.joins import Lookup
from clipdex.sources.batch_table import BatchTable
from clipdex.sources.buckets import (
    collect_key_hashes,
    read_buckets,
    write_bucketed_table,
)
from clipdex.streaming.base import StreamJob, is_new_group, with_batch_timestamp


class AlertStream(StreamJob):
    """Appends a row to ``alerts`` when incoming detections first make a document match a query.

    NOT queries are excluded because a later detection could invalidate the match. Detections must
    arrive in ``landed_at`` order for ``matched_at`` to be the earliest possible time.
    """

    def __init__(self, spark: SparkSession, folder: str, queries: DataFrame):
        super().__init__(folder)
        alert_queries = queries.filter(lower("verb") != "not")
        self.terms = Lookup(
            get_terms_with_thresholds(alert_queries).withColumnRenamed(
                "term", "object_type"
            )
        )
        self.alerts = BatchTable(
            spark,
            f"{folder}/alerts",
            "query_id bigint, document_id string, matched_at timestamp_ntz",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # AND queries have one requirement per term; other queries have only one. The state tracks
        # when each requirement was first met and the set of met requirements per document.
        requirement = when(col("needed") > 1, col("object_type")).otherwise("")
        group_keys = ["query_id", "needed", "document_id"]
        term_matches = (
            self.terms.join_to(filter_indexable(stream), ["object_type"])
            .filter(meets_threshold(zeroifnull("confidence"), col("min_confidence")))
            .withColumn("requirement", requirement)
        )
        return (
            with_batch_timestamp(term_matches)
            .groupingSets(
                [group_keys, [*group_keys, "requirement"]], *group_keys, "requirement"
            )
            .agg(
                size(collect_set("requirement")).alias("met"),
                F.min("landed_at").alias("first_met_at"),
                is_new_group(),
            )
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        is_newly_met = col("is_new") & col("requirement").isNotNull()
        new_matches = (
            rows.groupBy("query_id", "needed", "document_id")
            .agg(
                F.max("met").alias("met"),
                F.max(when(is_newly_met, col("first_met_at"))).alias("matched_at"),
            )
            .filter((col("met") == col("needed")) & col("matched_at").isNotNull())
        )
        self.alerts.commit(batch_id, new_matches)


class CallStream(StreamJob):
    """Writes search call results to ``hits`` and routes calls for unknown files to ``errors``.

    The archive is written once, bucketed by file, and each batch reads only the buckets for the
    files its calls reference. Omit ``archive`` to resume with the stored archive.
    """

    def __init__(
        self, spark: SparkSession, folder: str, archive: Archive | None = None
    ):
        super().__init__(folder)
        self._archive_folders = f"{folder}/files", f"{folder}/lists"
        if archive:
            for table, path in zip(
                (archive.files, archive.lists), self._archive_folders
            ):
                write_bucketed_table(table, path, "index_file")
        self.errors = BatchTable(
            spark, f"{folder}/errors", "call_id bigint, index_file string"
        )
        self.hits = BatchTable(
            spark,
            f"{folder}/hits",
            "call_id bigint, document_id string, call_mode string",
        )

    def archive_for(self, calls: DataFrame) -> Archive:
        """Read only the archive buckets that may contain the files referenced by ``calls``."""
        hashes = calls.agg(collect_key_hashes("index_file")).first()[0]
        spark = calls.sparkSession
        return Archive(
            *(read_buckets(spark, path, hashes) for path in self._archive_folders)
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        archive = self.archive_for(rows)
        requests = build_call_requests(rows, archive).withColumn(
            "call_mode", col("verb")
        )
        self.errors.commit(batch_id, requests.filter(col("verb") == MISSING_FILE))
        self.hits.commit(
            batch_id, find_request_hits(requests, archive, "call_id", "call_mode")
        )
