"""Read WARC archives in parallel splits, validating record boundaries by chaining offsets.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
split therefore reports all its *candidates*: the offsets of well-formed records, each with the
offset of its successor. The real records are those reachable along the chain from offset 0.
Pointer jumping finds them at two levels: within a split it computes each candidate's exit offset,
and across splits it finds the offset at which the real chain enters each split.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    ceil,
    col,
    explode,
    inline,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clipdex.llm import warc_records
from clipdex.llm.warc_records import Record
from clipdex.sources.workspace import save_step

# Record type of the sentinel row that marks where a file's record chain is broken.
UNREADABLE = "unreadable"

_SPLITS_PER_TASK = 16
_BUFFER_BYTES = 2**20

_SPLIT_FIELDS = {"file": pa.string(), "size": pa.int64(), "start": pa.int64()}
_CANDIDATES_SCHEMA = pa.schema(
    _SPLIT_FIELDS
    | dict.fromkeys(["offsets", "successors", "exits"], pa.list_(pa.int64()))
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = 2**22,
    with_payloads: bool = True,
) -> DataFrame:
    """Read records from a file, directory or glob. ``*.gz`` files need one gzip member per record.

    Returns ``file``, ``offset``, ``record_type``, the header ``fields`` keyed by lowercase name,
    the ``payload`` (null unless ``with_payloads``), and its ``payload_bytes`` and Base32 SHA-1
    ``payload_digest``, both computed from the bytes read.

    If the chain reaches invalid data, as in a truncated file, one ``unreadable`` row reports the
    offset; the rest of the file cannot be validated and is skipped. Empty files and directories
    produce no rows. Tasks read byte ranges through Arrow filesystems.
    """
    listing = spark.read.format("binaryFile").load(path).select("path", "length")
    files = listing.toDF("file", "size").where(col("size") > 0)
    split_count = ceil(col("size") / split_bytes)
    total_splits, max_splits = (
        files.agg(F.sum(split_count), F.max(split_count)).fillna(0).first()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_splits / _SPLITS_PER_TASK),
    )

    split_starts = sequence(lit(0), col("size") - 1, lit(split_bytes))
    splits = save_step(
        files.withColumn("start", explode(split_starts))
        .repartition(num_partitions)
        .mapInArrow(
            partial(_find_candidates, length=split_bytes),
            from_arrow_schema(_CANDIDATES_SCHEMA),
        )
    )
    entry_split_start = col("entry") - col("entry") % split_bytes
    read_partition = partial(_read_records, with_payloads=with_payloads)
    return (
        _resolve_entry_offsets(splits, max_splits)
        .withColumn("start", entry_split_start)
        .join(splits.drop("exits"), ["file", "start"])
        .repartition(num_partitions)
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the response and revisit records from :func:`read_warc` to pages with full payloads.

    Returns ``page_id``, ``url``, ``record_type``, ``payload``, ``payload_bytes``,
    ``payload_digest`` and, for a revisit, the ``page_id`` of its response as ``refers_to``. The
    last four are null for a revisit whose response is missing from ``records``.
    """
    fields = col("fields")
    record_type = col("record_type")
    payload_cols = ["payload", "payload_bytes", "payload_digest"]
    is_response = record_type == "response"
    response_id = when(is_response, fields["warc-record-id"]).otherwise(
        fields["warc-refers-to"]
    )
    pages = save_step(
        records.where(record_type.isin("response", "revisit")).select(
            fields[warc_records.PAGE_FIELD.lower()].try_cast("bigint").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            record_type,
            *payload_cols,
            response_id.alias("response_id"),
        )
    )
    responses = pages.where(is_response)
    revisits = pages.where(~is_response).drop(*payload_cols)
    originals = save_step(
        responses.select(
            "response_id", *payload_cols, col("page_id").alias("refers_to")
        )
        .dropDuplicates(["response_id"])
        .join(revisits.select("response_id").distinct(), "response_id", "left_semi")
    )
    resolved = revisits.join(originals, "response_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _resolve_entry_offsets(splits: DataFrame, max_splits: int) -> DataFrame:
    """Find each ``entry`` where a ``file``'s chain from offset 0 enters a split or is broken.

    Each iteration doubles the ``jump`` distance and marks the targets of reachable entries as
    reachable, so a file with n splits takes log2(n) iterations.
    """
    edges = splits.select(
        "file", "size", inline(arrays_zip("offsets", "exits"))
    ).select(
        "file",
        col("offsets").alias("entry"),
        when(col("exits") < col("size"), col("exits")).alias("jump"),
    )
    has_jump = col("jump").isNotNull()
    entries = save_step(
        splits.where(col("start") == 0)
        .select("file", col("start").alias("entry"))
        .union(edges.where(has_jump).select("file", "jump"))
        .distinct()
        .join(edges.hint("merge"), ["file", "entry"], "left")
        .withColumn("is_reached", col("entry") == 0)
    )
    for _ in range(max_splits.bit_length()):
        next_jumps = entries.select("file", "entry", "jump").toDF(
            "file", "jump", "next_jump"
        )
        reachable_jumps = entries.where(has_jump & col("is_reached"))
        entries = save_step(
            entries.join(next_jumps, ["file", "jump"], "left")
            .select("file", "entry", "next_jump", "is_reached")
            .union(reachable_jumps.select("file", "jump", lit(None), "is_reached"))
            .groupBy("file", "entry")
            .agg(
                F.max("next_jump").alias("jump"),
                bool_or("is_reached").alias("is_reached"),
            )
        )
    return entries.where("is_reached").select("file", "entry")


def _find_candidates(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for split in _iter_rows(batches):
        with _open_split(split) as (file, magic, read):
            file.seek(split["start"])
            matches = re.finditer(re.escape(magic), file.read(length + len(magic) - 1))
            starts = [split["start"] + match.start() for match in matches]
            edges = [
                (pos, record.end)
                for pos in starts
                if (record := read(pos, with_block=False))
            ]
        offsets, successors = np.array(edges, np.int64).reshape(-1, 2).T
        *_, chain_ends = _iter_jump_tables(offsets, successors)
        row = split | {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[chain_ends],
        }
        yield pa.RecordBatch.from_pylist([row], _CANDIDATES_SCHEMA)


def _read_records(
    batches: Iterable[pa.RecordBatch], with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    for split in _iter_rows(batches):
        offsets, successors = np.array(
            [split["offsets"], split["successors"]], np.int64
        )
        is_reached = offsets == split["entry"]
        for jumps in _iter_jump_tables(offsets, successors):
            is_reached[jumps[is_reached]] = True
        with _open_split(split) as (_, _, read):
            rows = [
                {"file": split["file"], "offset": offset}
                | _record_to_dict(read(offset), with_payloads)
                for offset in offsets[is_reached].tolist() or [split["entry"]]
            ]
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices 1, 2, 4, ... steps ahead of each candidate, clamped to its chain's end."""
    indices = np.arange(len(offsets))
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    jumps = np.where(offsets[next_indices] == successors, next_indices, indices)
    for _ in range(len(offsets).bit_length() + 1):
        yield jumps
        jumps = jumps[jumps]


def _record_to_dict(record: Record | None, with_payload: bool) -> dict:
    if record is None:
        return {"record_type": UNREADABLE}
    payload = record.payload
    return {
        "record_type": record.fields.get("warc-type"),
        "fields": record.fields,
        "payload_bytes": len(payload),
        "payload_digest": warc_records.payload_digest(payload),
        "payload": payload if with_payload else None,
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


@contextmanager
def _open_split(
    split: dict,
) -> Iterator[tuple[io.BufferedReader, bytes, Callable[..., Record | None]]]:
    """Yield a split's open file, its magic bytes, and a function that reads a record by offset."""
    magic = warc_records.PLAIN_MAGIC
    read = warc_records.read_plain
    if split["file"].endswith(".gz"):
        magic = warc_records.GZIP_MAGIC
        read = warc_records.read_gzipped
    filesystem, path = warc_records.resolve_filesystem(split["file"])
    with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
        yield file, magic, partial(read, file, size=split["size"])
