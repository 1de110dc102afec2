"""Read and write text files: JSON lines, tab-separated index files and statistics CSV files.

The writers expect ``documents`` to be formatted with ``plain_spelling`` (``quoted_spelling`` for
CSV) already, because long lists are better formatted in chunks before concatenation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)

from clipdex.functions.formats import (
    STATS_COLUMNS,
    sanitize_first_field,
    format_index_line,
    quoted_spelling,
)
from clipdex.operators.joins import join_lookup

# The CSV writer trims values by default, which would merge ' door' into 'door'.
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_lines(
    spark: SparkSession,
    path: str,
    file_column: str = "file_name",
    line_sep: str | None = None,
) -> DataFrame:
    """Read plain or compressed text from a file, directory or glob.

    Returns ``line_id`` (unique and increasing within each file), the file path and ``raw_line``.
    Lines are split on LF, CR or CRLF unless ``line_sep`` is given.
    """
    return spark.read.text(path, lineSep=line_sep).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias(file_column),
        col("value").alias("raw_line"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``raw_line`` with its base ``file_name`` and 1-based ``line_no``.

    A first pass counts the lines in each input split, so large files are read in parallel and
    lines are numbered without shuffling the text.
    """
    lines = spark.read.text(path).select(
        monotonically_increasing_id().alias("serial"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        col("value").alias("raw_line"),
    )
    split_keys = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    encoded_name = replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys,
            url_decode(encoded_name).alias("file_name"),
            (cumulative_lines - col("last_serial")).alias("shift"),
        )
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return join_lookup(lines, split_offsets, split_keys).select(
        "file_name", line_no, "raw_line"
    )


def write_index(
    index: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write ``object_type`` and ``documents`` as TSV without a header or quoting.

    With ``partition_cols``, the output is partitioned and only the partitions being written are
    overwritten. A row without a type becomes a blank line, which represents an empty index.
    """
    lines = index.select(
        *partition_cols, format_index_line(col("object_type"), col("documents"))
    )
    _create_overwrite_writer(lines, partition_cols).text(path)


def write_index_chunks(chunks: DataFrame, path: str) -> None:
    """Write ``object_type``, ``chunk_no`` and ``documents`` as TSV."""
    fields = col("object_type"), col("chunk_no").cast("string"), col("documents")
    _create_overwrite_writer(chunks.select(format_index_line(*fields))).text(path)


def write_quoted_index(index: DataFrame, path: str) -> None:
    """Write ``object_type`` and ``documents`` as headerless TSV, with CSV quoting as needed."""
    df = _with_quotable_types(index).select("object_type", "documents")
    _create_overwrite_writer(df).csv(path, sep="\t", emptyValue=",", **_NO_TRIM_OPTIONS)


def write_stats(
    index: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write the four statistics columns as CSV with a header."""
    df = _with_quotable_types(index).select(*partition_cols, *STATS_COLUMNS)
    _create_overwrite_writer(df, partition_cols).csv(
        path, header=True, **_NO_TRIM_OPTIONS
    )


def _with_quotable_types(index: DataFrame) -> DataFrame:
    return index.withColumn(
        "object_type", sanitize_first_field(quoted_spelling(col("object_type")))
    )


def _create_overwrite_writer(
    df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrameWriter:
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
    return writer
