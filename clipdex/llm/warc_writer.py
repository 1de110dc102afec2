"""Write pages to WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from clipdex.llm.rows import split_by_bloom_filter
from clipdex.llm.warc_records import PAGE_FIELD, resolve_filesystem, serialize_record
from clipdex.sources.filesystem import exists, qualify_path, make_folder
from clipdex.sources.workspace import save_step

# WARC 1.1 revisit profile for payloads deduplicated by digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 2**20
_ROWS_PER_SLICE = 256


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page to an empty or new ``folder`` and return the record count.

    ``pages`` has an integer ``page_id``, ``url`` and ``html`` (text or binary); other columns are
    ignored. Among identical payloads of at least ``min_revisit_bytes``, the page with the smallest
    id becomes a ``response`` record and the rest become ``revisit`` records. Each record is a
    separate gzip member, or uncompressed if ``gzip_level`` is None. Records are timestamped with
    ``captured_at``, which defaults to the current time.

    A null payload is written as empty, a null or empty URL becomes ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Null ids sort last. Rows with the same id and
    payload produce duplicate records. Empty input produces an empty folder.

    Each task writes to a hidden temporary file and then renames it, so failed or retried tasks
    do not publish partial or duplicate files.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    ).withColumns({"sha1": F.sha1("payload"), "size": length("payload")})
    originals = save_step(
        captures.filter(col("size") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    candidates, unique = split_by_bloom_filter(captures, originals, "sha1")
    records = unique.unionByName(
        candidates.join(originals, "sha1", "left"), allowMissingColumns=True
    )

    make_folder(spark, folder)
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(
        _write_file,
        folder=qualify_path(spark, folder),
        date=capture_time.strftime("%Y-%m-%dT%H:%M:%SZ"),
        gzip_level=gzip_level,
    )
    return (
        records.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, gzip_level: int | None
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_SLICE)
        for page in batch.slice(start, _ROWS_PER_SLICE).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    fs, path = resolve_filesystem(folder)
    filename = (
        f"part-{task.partitionId():05d}.warc{'' if gzip_level is None else '.gz'}"
    )
    temp_path = f"{path}/.{filename}.{task.taskAttemptId()}"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for page in chain([first_page], pages):
            record = _serialize_page(date, **page)
            file.write(
                record
                if gzip_level is None
                else gzip.compress(record, gzip_level, mtime=0)
            )
            count += 1
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"records": [count]})


def _serialize_page(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: str,
    size: int,
    original_id: int | None,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        PAGE_FIELD: page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_revisit:
        return serialize_record(fields, _HTTP_HEADER_TEMPLATE % size + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, sha1),
    }
    return serialize_record(fields, _HTTP_HEADER_TEMPLATE % size)


def _record_id(page_id: int | None, sha1: str) -> str:
    """Return a deterministic id, so a revisit can reference its original without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{sha1}').urn}>"
