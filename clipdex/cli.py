"""Build an index of detected objects, keep one current, search one, or run a named query."""

from __future__ import annotations

import argparse
import logging
import os
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clipdex.jobs.build import PREVIEW_SUFFIX, BuildError, build, build_table
from clipdex.jobs.load import INDEX_FORMATS, open_postings, run_session
from clipdex.jobs.word_index import WordIndex, index_text_files
from clipdex.operators import search
from clipdex.plans.catalog import named_queries, describe_query
from clipdex.sources.filesystem import exists
from clipdex.sources.tables import SCHEMAS, overwrite_table
from clipdex.streaming.base import read_line_stream
from clipdex.streaming.indexing import PostingStream

_WORDS_INDEX_FORMAT = "words"


class UsageError(Exception):
    """Raised when a command refers to a missing resource or has incompatible options."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Spark is configured by ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("clipdex").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    spark = (
        SparkSession.builder.appName("clipdex")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    try:
        options.run(spark, options)
    except (UsageError, BuildError, AnalysisException, FileNotFoundError) as error:
        print(f"clipdex: {error}", file=sys.stderr)
        return 1
    except BrokenPipeError:
        # The reader (e.g. head) closed the pipe. Redirect stdout so the flush at exit cannot fail.
        os.dup2(os.open(os.devnull, os.O_WRONLY), sys.stdout.fileno())
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clipdex", description=__doc__)
    parser.add_argument(
        "-q", "--quiet", action="store_true", help="report only problems"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    text_parser = add_command("build", _run_build)
    text_parser.add_argument(
        "--with-stats", action="store_true", help="add means and counts"
    )
    text_parser.add_argument(
        "-c", "--confidence", default="0", help="threshold for --with-stats"
    )
    text_parser.add_argument(
        "--safe-only", action="store_true", help="set unsafe postings aside"
    )
    table_parser = add_command("build-table", _run_build_table)
    table_parser.add_argument(
        "-c", "--confidence", help="index only objects that reach this"
    )
    for subparser in (text_parser, table_parser):
        subparser.add_argument("input", help="file, folder or glob of JSON lines")
        subparser.add_argument(
            "output", help="index folder; earlier content is replaced"
        )
        subparser.add_argument(
            "--strict", action="store_true", help="abort on an unusable record"
        )

    words_parser = add_command("build-words", _run_build_words)
    words_parser.add_argument(
        "input", help="file, folder or glob with one document per line"
    )
    words_parser.add_argument(
        "output", help="index folder; earlier content is replaced"
    )

    watch_parser = add_command("watch", _run_watch)
    watch_parser.add_argument(
        "inbox", help="folder in which files of JSON lines arrive"
    )
    watch_parser.add_argument(
        "output", help="folder for the postings and the stream's progress"
    )
    watch_parser.add_argument(
        "--every", help="keep running at intervals such as '1 minute'"
    )

    search_parser = add_command("search", _search)
    search_parser.add_argument("index", help="index file or folder")
    search_parser.add_argument(
        "--format", choices=[*INDEX_FORMATS, _WORDS_INDEX_FORMAT], default="text"
    )
    search_parser.add_argument(
        "--stats", action="store_true", help="rank the types by their documents"
    )
    search_parser.add_argument(
        "-s", "--search", metavar="TYPE", help="documents with this type"
    )
    for flag, name in (("--and", "all"), ("--or", "any"), ("--not", "none")):
        search_parser.add_argument(
            flag,
            dest=name,
            nargs="+",
            default=[],
            metavar="TYPE",
            help=f"with {name} of these",
        )
    search_parser.add_argument(
        "--script", help="local file of commands such as 'not person door'"
    )

    queries = named_queries()
    query_parser = add_command("query", _run_query)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {describe_query(query)}" for name, query in queries.items()
    )
    query_parser.add_argument(
        "query", choices=queries, metavar="query", help="one of the names below"
    )
    query_parser.add_argument("data_dir", help="folder that holds <table>.parquet")

    for result_parser in (search_parser, query_parser):
        result_parser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
    return parser


def _run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index files of JSON lines as tab-separated lists."""
    result = build(
        spark,
        options.input,
        options.output,
        options.confidence,
        options.with_stats,
        strict=options.strict,
        safe_only=options.safe_only,
    )
    logging.getLogger(__name__).info(result.summary())
    overwrite_table(result.preview, options.output.rstrip("/") + PREVIEW_SUFFIX)


def _run_build_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index files of JSON lines as a Parquet table, which has no limit on a type's documents."""
    build_table(
        spark, options.input, options.output, options.confidence, strict=options.strict
    )


def _run_build_words(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index the words of text files, taking each line as a document."""
    index_text_files(spark, options.input, options.output)


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the files that have arrived since the last run to a posting table."""
    line_stream = read_line_stream(spark, options.inbox)
    PostingStream(spark, options.output).start(
        line_stream, options.every
    ).awaitTermination()


def _search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Search an index. Of --stats, --search, --and, --or and --script, the first listed decides."""
    if not exists(spark, options.index):
        raise UsageError(f"the index {options.index} does not exist")
    if not (options.stats or options.script or _has_search_terms(options)):
        raise UsageError(
            "nothing to search for: name a term, or give --stats or --script"
        )
    if options.format == _WORDS_INDEX_FORMAT and (options.stats or options.script):
        raise UsageError("--stats and --script need an index of objects")
    if options.none and (options.search or options.all):
        raise UsageError("--not goes with --or, or alone")
    _write_or_print(_search_index(spark, options), options.output)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of input tables."""
    _write_or_print(
        named_queries()[options.query](spark, options.data_dir), options.output
    )


def _has_search_terms(options: argparse.Namespace) -> bool:
    return bool(options.search or any([*options.all, *options.any, *options.none]))


def _search_index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    required_terms = [options.search] if options.search else options.all
    if options.format == _WORDS_INDEX_FORMAT:
        query = (0, " ".join(required_terms or options.any), " ".join(options.none))
        queries = spark.createDataFrame([query], SCHEMAS["word_queries"])
        mode = "and" if required_terms else "not" if options.none else "or"
        hits = WordIndex(spark, options.index).search(queries, [mode])
        return hits.orderBy(hits.columns).drop("query_id", "search_mode")

    index_args = (spark, options.index, options.format)
    if options.stats:
        ranked = (
            run_session(*index_args, ["stats"]).filter("place > 0").orderBy("place")
        )
        return ranked.select(
            ranked.item.alias("object_type"),
            "document_count",
            "place",
            "total_documents",
        )
    if not _has_search_terms(options):
        commands = Path(options.script).read_text(encoding="utf-8-sig").split("\n")
        return run_session(*index_args, commands).orderBy("command_no", "place")

    postings = open_postings(*index_args)
    if required_terms:
        return search.search_and(postings, required_terms).orderBy("document_id")
    return search.search_not(postings, options.any, options.none).orderBy("document_id")


def _write_or_print(df: DataFrame, output_path: str | None) -> None:
    """Write to Parquet if a path is given; otherwise print rows, one partition at a time."""
    if output_path:
        df.write.parquet(output_path)
        return
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")
