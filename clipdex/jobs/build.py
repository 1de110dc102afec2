"""Jobs that build a tab-separated index or a posting table from JSON Lines files."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from clipdex.functions.formats import STATS_COLUMNS, plain_spelling, quoted_spelling
from clipdex.jobs.stored_index import CHUNKS_SUFFIX, POSTINGS_SUFFIX, StoredIndex
from clipdex.operators.line_reports import compute_type_distribution
from clipdex.operators.postings import (
    POSTING_KEYS,
    SCORE_SUMS,
    build_posting_lists,
    preview,
    filter_safe_postings,
    finalize_stats,
    find_unsafe_postings,
)
from clipdex.operators.tally import PostingCounts
from clipdex.sources.filesystem import exists, qualify_path, pattern_overlaps_folder
from clipdex.sources.tables import (
    cluster_by_columns,
    ensure_parallelism,
    overwrite_table,
)
from clipdex.sources.text_files import (
    read_lines,
    write_index,
    write_quoted_index,
    write_stats,
)
from clipdex.sources.workspace import run_concurrently

# Suffixes appended to the index path to name its sibling output folders.
STATS_SUFFIX = "_with_stats"
QUARANTINE_SUFFIX = "_quarantine"
UNSAFE_SUFFIX = "_unsafe"
REPORT_SUFFIX = "_report"
PREVIEW_SUFFIX = "_preview"
_SUFFIXES = (
    "",
    STATS_SUFFIX,
    QUARANTINE_SUFFIX,
    UNSAFE_SUFFIX,
    REPORT_SUFFIX,
    PREVIEW_SUFFIX,
    POSTINGS_SUFFIX,
    CHUNKS_SUFFIX,
)

_log = logging.getLogger(__name__)


class BuildError(Exception):
    """Raised when a build has invalid arguments, input or output."""


@dataclass(frozen=True)
class BuildResult:
    """Outputs of a completed build.

    ``index`` has one row per type, computed lazily from ``stored``, and ``preview`` is its first
    20 rows, untruncated. ``report`` is one row with the input totals and ``commonest_types``.
    """

    index: DataFrame
    preview: DataFrame
    stored: StoredIndex
    report: DataFrame
    quarantine: DataFrame

    def summary(self) -> str:
        """Format the report as text."""
        totals = self.report.first().asDict()
        top_types = totals.pop("commonest_types")
        return "\n".join(
            [
                "Totals:",
                *(f"  {name}: {value}" for name, value in totals.items()),
                "Most frequent types:",
                *(f"  {row.object_type}: {row.pair_count}" for row in top_types),
            ]
        )


def build(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_confidence: float | str = 0.0,
    with_stats: bool = False,
    *,
    strict: bool = False,
    safe_only: bool = False,
    progress: Callable[[str], None] = _log.info,
) -> BuildResult:
    """Index the JSON lines in a file, folder or glob, overwriting any existing output.

    By default, every object with a type is indexed. ``with_stats`` indexes only objects that meet
    ``min_confidence``, and also writes a statistics folder.

    The quarantine, a :class:`StoredIndex` and the report are written first and have no size limit.
    The text outputs, with one line per type, are written last because Spark cannot write a 2 GB
    line. If that step fails, the stored postings are still searchable.

    Blank and malformed lines are skipped. Other invalid lines are quarantined or, if ``strict`` is
    set, abort the build before anything is written. ``safe_only`` moves postings that a text index
    cannot represent to a separate table. ``progress`` is called after each completed step.

    Every output is rebuilt from the input alone, so an interrupted build is safe to rerun.
    """
    threshold = _parse_threshold(min_confidence)
    output_path = qualify_path(spark, output_path)
    check_paths(spark, input_path, (output_path + suffix for suffix in _SUFFIXES))
    if threshold and not with_stats:
        _log.warning(
            "the confidence threshold applies only to the build with statistics"
        )

    counts = _tally_files(spark, input_path, threshold if with_stats else None, strict)
    postings = _select_postings(counts, with_stats)
    if safe_only:
        overwrite_table(find_unsafe_postings(postings), output_path + UNSAFE_SUFFIX)
        postings = filter_safe_postings(postings)
    stored_index, report, quarantine = run_concurrently(
        spark,
        lambda: StoredIndex.write(
            postings, output_path, SCORE_SUMS if with_stats else ()
        ),
        lambda: overwrite_table(_report(counts), output_path + REPORT_SUFFIX),
        lambda: overwrite_table(counts.rejected(), output_path + QUARANTINE_SUFFIX),
    )
    progress("stored the postings, the report and the quarantine")

    if with_stats:
        posting_lists = finalize_stats(stored_index.lists(quoted_spelling))
        write_stats(posting_lists, output_path + STATS_SUFFIX)
        progress("wrote the statistics")
        write_quoted_index(posting_lists, output_path)
    else:
        write_index(stored_index.lists(plain_spelling), output_path)
    progress("wrote the index")
    index = _select_index_rows(stored_index.lists())
    return BuildResult(
        index, preview_table(stored_index.postings), stored_index, report, quarantine
    )


def build_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_confidence: float | str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Index JSON lines into a Parquet table with one row per type and document, and return it.

    Use this format for large inputs. A text index has one line per type, which Spark limits to
    2 GB. The table has no such limit, stores every value losslessly, and lets searches skip the
    row groups of other types.

    Each row includes ``instances``. If ``min_confidence`` is set, only objects that meet it are
    counted and rows also include ``confidence_sum``. Invalid lines are handled as in :func:`build`.
    """
    threshold = None if min_confidence is None else _parse_threshold(min_confidence)
    output_path = qualify_path(spark, output_path)
    check_paths(spark, input_path, [output_path, output_path + QUARANTINE_SUFFIX])

    counts = _tally_files(spark, input_path, threshold, strict)
    overwrite_table(counts.rejected(), output_path + QUARANTINE_SUFFIX)
    return overwrite_table(
        cluster_by_columns(
            _select_postings(counts, threshold is not None), POSTING_KEYS
        ),
        output_path,
    )


def preview_table(postings: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first index rows of a posting table, untruncated.

    Statistics are included if the table has confidences. Evaluation is lazy, and posting lists are
    built only for the returned rows.
    """
    first_types = preview(postings.select("object_type").distinct(), num_rows)
    preview_postings = postings.filter(
        col("object_type") <= first_types.agg(F.max("object_type")).scalar()
    )
    sum_columns = SCORE_SUMS if "confidence_sum" in postings.columns else ()
    return preview(
        _select_index_rows(build_posting_lists(preview_postings, sums=sum_columns)),
        num_rows,
    )


def check_paths(
    spark: SparkSession, input_path: str, output_paths: Iterable[str]
) -> None:
    """Raise :class:`BuildError` if the input is missing or overlaps an output folder."""
    if not exists(spark, input_path):
        raise BuildError(f"no input at {input_path}")
    for output_path in output_paths:
        if pattern_overlaps_folder(spark, input_path, output_path):
            raise BuildError(f"writing {output_path} would replace the input")


def _parse_threshold(value: float | str) -> float:
    try:
        threshold = float(value)
    except (TypeError, ValueError):
        threshold = math.nan
    if math.isnan(threshold):
        raise BuildError(f"the confidence threshold must be a number, not {value!r}")
    return threshold


def _tally_files(
    spark: SparkSession, path: str, threshold: float | None, strict: bool
) -> PostingCounts:
    lines = ensure_parallelism(read_lines(spark, path), "line_id")
    counts = PostingCounts.of(lines, threshold, bulk=True).stored()
    if strict and (line := counts.rejected().orderBy("line_id").first()):
        raise BuildError(
            f"{line.file_name} has a line of class {line.line_class}: {line.raw_line}"
        )
    return counts


def _select_postings(counts: PostingCounts, scored: bool) -> DataFrame:
    return (
        counts.scored_postings()
        if scored
        else counts.postings().select(*POSTING_KEYS, "instances")
    )


def _select_index_rows(posting_lists: DataFrame) -> DataFrame:
    if "confidence_sum" in posting_lists.columns:
        return finalize_stats(posting_lists).select(*STATS_COLUMNS)
    return posting_lists.select("object_type", "documents")


def _report(counts: PostingCounts) -> DataFrame:
    entry = struct(
        -col("pair_count"), struct("object_type", "pair_count").alias("type")
    )
    top_types = compute_type_distribution(counts.postings()).agg(
        sort_array(collect_list(entry))["type"]
    )
    return counts.report().withColumn("commonest_types", top_types.scalar())
