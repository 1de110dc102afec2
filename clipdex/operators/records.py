"""Parse JSON lines and extract detected objects.

A record stores its document ID as a key of ``meta`` and lists its objects under ``types``::

    {"meta": {"Person": 1, "clip-9": {}}, "types": {"7": {"type": "crate", "confidence": 0.86}}}

Every field is optional. A duplicate key keeps its first position and its last value.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    explode_outer,
    get,
    inline,
    lit,
    posexplode_outer,
    when,
)

from clipdex.functions.confidence import meets_threshold
from clipdex.functions.decoded_records import decoded_reading
from clipdex.functions.record_rules import (
    GOOD,
    parse_record_strict,
    preparse_line,
    parse_record_fast,
)
from clipdex.functions.text import strip

UNKNOWN_DOCUMENT = "unknown"


def parse_lines(
    lines: DataFrame,
    column: str = "raw_line",
    scored: bool = True,
    *,
    bulk: bool = False,
) -> DataFrame:
    """Classify each line and add its parsed fields, without a shuffle.

    ``line_class`` is the first that applies: ``blank``; ``malformed`` (not exactly one JSON
    value); ``wrong_shape`` (the record, ``meta``, ``types`` or an entry of ``types`` is not an
    object); ``bad_confidence`` (a confidence is not numeric); ``good``.

    The last two classes are records and also get ``document_id``, ``candidate_count`` (the number
    of candidate ID keys) and the parallel arrays ``object_types`` and ``confidences``, with nulls
    for invalid values. For other lines these columns are null.

    If ``scored`` is false, confidences are skipped, which is faster, and every record is ``good``.

    ``bulk`` produces the same rows using Python workers, which add startup overhead but are faster
    on large inputs. Otherwise, all work stays in the JVM.
    """
    parse_expr, record_expr = (
        _build_udf_parse_exprs(scored) if bulk else _build_native_parse_exprs(scored)
    )
    candidates = col("candidates")
    document_id = coalesce(get(candidates, 0), lit(UNKNOWN_DOCUMENT))
    return (
        lines.withColumn("_line", _strip_line(col(column)))
        .withColumn("_parsed", parse_expr)
        .withColumn("_reading", record_expr)
        # The generator blocks predicate pushdown, which would duplicate the parse in later filters.
        .select(*lines.columns, inline(array("_reading")))
        .select(
            *lines.columns,
            "line_class",
            when(candidates.isNotNull(), document_id).alias("document_id"),
            array_size(array_distinct(candidates)).alias("candidate_count"),
            "object_types",
            "confidences",
        )
    )


def extract_object_pairs(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one (``object_type``, ``document_id``) row per parsed object with a non-null type."""
    return records.select(
        *extra_columns,
        explode_outer("object_types").alias("object_type"),
        "document_id",
    ).filter(col("object_type").isNotNull())


def extract_scored_objects(
    records: DataFrame, min_confidence: float, *extra_columns: str
) -> DataFrame:
    """Extract typed objects meeting the threshold from valid lines, with confidence as parsed."""
    objects = posexplode_outer("object_types").alias("place", "object_type")
    return (
        records.filter(col("line_class") == GOOD)
        .select(*extra_columns, objects, "document_id", "confidences")
        .withColumn("confidence", get("confidences", col("place")))
        .filter(
            col("object_type").isNotNull()
            & meets_threshold(col("confidence"), min_confidence)
        )
        .select(*extra_columns, "object_type", "document_id", "confidence")
    )


def extract_scored_pairs(
    records: DataFrame, min_confidence: float, *extra_columns: str
) -> DataFrame:
    """Return :func:`extract_scored_objects` with confidence cast to the index's 32-bit float."""
    return extract_scored_objects(records, min_confidence, *extra_columns).withColumn(
        "confidence", col("confidence").cast("float")
    )


def _strip_line(line: Column) -> Column:
    """Strip whitespace, skipping the full-line scan if the line starts and ends with braces."""
    return when(line.startswith("{") & line.endswith("}"), line).otherwise(strip(line))


def _build_udf_parse_exprs(scored: bool) -> tuple[Column, Column]:
    """Build the UDF parse expressions. Not cached, because a UDF is bound to its SparkContext."""
    return decoded_reading(col("_line"), scored), coalesce(
        "_parsed", _build_fallback_parse_expr(scored)
    )


@cache
def _build_native_parse_exprs(scored: bool) -> tuple[Column, Column]:
    """Build the native Spark parse expressions.

    Cached, because building them takes longer than parsing a micro-batch.
    """
    line = col("_line")
    fast_path = parse_record_fast(col("_parsed"), line, scored)
    return preparse_line(line, scored), coalesce(
        fast_path, _build_fallback_parse_expr(scored)
    )


@cache
def _build_fallback_parse_expr(scored: bool) -> Column:
    return parse_record_strict(col("_line"), scored)
