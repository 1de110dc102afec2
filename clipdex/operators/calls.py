"""Evaluate search calls and prompt sessions against the index file that each one specifies.

Both become *requests*: rows of ``index_file``, ``verb``, ``include_types`` and ``exclude_types``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    md5,
    size,
    split,
    struct,
    to_json,
    unhex,
    when,
)

from clipdex.functions.text import split_on_white_space
from clipdex.operators.archive import Archive
from clipdex.operators.joins import Lookup, join_lookup
from clipdex.operators.matching import (
    to_term_postings,
    filter_to_query_terms,
    explode_clause_terms,
    match_clauses,
)
from clipdex.operators.ordering import concat_sorted
from clipdex.operators.search import SEARCH_VERBS, clean_term_list, build_type_clauses
from clipdex.sources.workspace import checkpoint

MISSING_FILE = "missing_file"
PROMPT = "prompt"
ANSWERED_VERBS = (*SEARCH_VERBS, "list", "stats")

_REQUEST_COLUMNS = ("index_file", "verb", "include_types", "exclude_types")
_EMPTY_LIST = "-"


def parse_commands(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line``, replacing it with ``verb``, ``include_types`` and ``exclude_types``.

    Supported commands are ``search a``, ``and a b ...``, ``or a b ...``, ``not a,b c,d`` (``-`` is
    an empty list), ``list``, ``stats``, ``help`` and ``quit`` or ``exit``. Command names are
    case-insensitive. Other lines get the verb ``blank`` or ``invalid``.
    """
    command = lower(get("_pieces", 0))
    verb = col("verb")
    argument_count = size("_pieces") - 1
    is_valid = (
        command.isin("help", "list", "stats", "quit")
        | ((command == "search") & (argument_count == 1))
        | (command.isin("and", "or") & (argument_count >= 1))
        | ((command == "not") & (argument_count == 2))
    )

    def parse_list_argument(position: int) -> Column:
        argument = get("_pieces", position)
        is_list = (verb == "not") & (argument != _EMPTY_LIST)
        return when(is_list, split(argument, ",")).otherwise(array())

    arguments = F.slice("_pieces", 2, argument_count)
    return (
        lines.withColumn("_pieces", split_on_white_space("raw_line"))
        .withColumn(
            "verb",
            when(command.isNull(), "blank")
            .when(command == "exit", "quit")
            .when(is_valid, command)
            .otherwise("invalid"),
        )
        .withColumns(
            {
                "include_types": when(
                    verb.isin("search", "and", "or"), arguments
                ).otherwise(parse_list_argument(1)),
                "exclude_types": parse_list_argument(2),
            }
        )
        .drop("raw_line", "_pieces")
    )


def build_call_requests(calls: DataFrame, archive: Archive) -> DataFrame:
    """Build one request per ``call_id``. Option precedence is: stats, search, and, or.

    Calls without options get the verb ``prompt``; calls for an unknown file get ``missing_file``.
    """
    options = {
        "search": when(col("search_type") != "", array("search_type")),
        "and": clean_term_list("and_types"),
        "or": clean_term_list("or_types"),
    }
    empty_terms = array().cast("array<string>")

    def make_request(verb: str, terms: Column = empty_terms) -> Column:
        return struct(lit(verb).alias("verb"), terms.alias("include_types"))

    request = coalesce(
        when(col("is_present").isNull(), make_request(MISSING_FILE)),
        when(col("want_stats"), make_request("stats")),
        *(
            when(size(terms) > 0, make_request(verb, terms))
            for verb, terms in options.items()
        ),
        make_request(PROMPT),
    )
    existing_files = archive.files.withColumn("is_present", lit(True))
    return (
        join_lookup(calls, existing_files, ["index_file"], "left")
        .withColumn("chosen", request)
        .select("call_id", "index_file", "chosen.*", empty_terms.alias("exclude_types"))
    )


def build_session_requests(
    call_requests: DataFrame, prompt_lines: DataFrame
) -> DataFrame:
    """Build one request per ``prompt_id`` for non-blank lines before the call's first quit."""
    commands = checkpoint(
        parse_commands(
            prompt_lines.select("prompt_id", "call_id", "raw_line").distinct()
        )
    )
    first_quits = (
        commands.filter(col("verb") == "quit")
        .groupBy("call_id")
        .agg(F.min("prompt_id").alias("quit_id"))
    )
    sessions = (
        call_requests.filter(col("verb") == PROMPT)
        .select("call_id", "index_file")
        .join(first_quits, "call_id", "left")
    )
    return (
        join_lookup(commands.filter(col("verb") != "blank"), sessions, ["call_id"])
        .filter(col("quit_id").isNull() | (col("prompt_id") < col("quit_id")))
        .select("prompt_id", "call_id", *_REQUEST_COLUMNS)
    )


def find_request_hits(
    requests: DataFrame, archive: Archive, *key_cols: str
) -> DataFrame:
    """Find the documents matching each search request, keyed by ``key_cols``, in its index file.

    Posting lists are filtered first, so only those for queried terms are exploded.
    """
    scope = ["index_file"]
    terms = Lookup(
        explode_clause_terms(build_type_clauses(requests, *key_cols, *scope))
    )
    postings = (
        filter_to_query_terms(to_term_postings(archive.lists), terms, scope)
        .select(*scope, "term", explode("document_ids").alias("document_id"))
        .distinct()
    )
    return match_clauses(terms, postings, [*key_cols, "document_id"], scope=scope).drop(
        "matched"
    )


def answer_requests(requests: DataFrame, archive: Archive) -> DataFrame:
    """Add ``answer_count`` and ``answer``; both are null for verbs not in ``ANSWERED_VERBS``.

    A search returns its sorted hits, ``list`` returns the sorted types, and ``stats`` returns the
    total and per-type document counts. Identical requests are evaluated once. The archive is read
    several times, so checkpoint it first with :meth:`Archive.stored`.
    """
    request_hash = unhex(md5(to_json(struct(*_REQUEST_COLUMNS))))
    requests = checkpoint(requests.withColumn("question", request_hash))
    distinct_requests = requests.select("question", *_REQUEST_COLUMNS).distinct()
    hits = find_request_hits(distinct_requests, archive, "question")
    metadata_requests = distinct_requests.filter(col("verb").isin("list", "stats"))
    posting_lists = join_lookup(
        archive.lists,
        metadata_requests.select("index_file", "verb", "question"),
        ["index_file"],
    )
    answers = (
        concat_sorted(hits, ["question"], "document_id", ",")
        .unionByName(_build_list_answers(posting_lists.filter(col("verb") == "list")))
        .unionByName(_build_stats_answers(posting_lists.filter(col("verb") == "stats")))
    )
    is_answered = col("verb").isin(*ANSWERED_VERBS)
    return (
        join_lookup(requests, answers, ["question"], "left")
        .withColumns(
            {
                "answer_count": when(is_answered, coalesce("value_count", lit(0))),
                "answer": when(is_answered, coalesce("joined", lit(""))),
            }
        )
        .drop("question", "value_count", "joined")
    )


def answer_calls(calls: DataFrame, archive: Archive) -> DataFrame:
    """Return each call with its ``call_mode``, its file's ``type_count`` and its answer."""
    archive = archive.stored()
    type_counts = archive.lists.groupBy("index_file").agg(
        F.count("*").alias("type_count")
    )
    answered = answer_requests(build_call_requests(calls, archive), archive)
    type_count = when(col("verb") != MISSING_FILE, coalesce("type_count", lit(0)))
    return join_lookup(answered, type_counts, ["index_file"], "left").select(
        "call_id",
        col("verb").alias("call_mode"),
        type_count.alias("type_count"),
        col("answer_count").alias("document_count"),
        "answer",
    )


def answer_sessions(
    calls: DataFrame, prompt_lines: DataFrame, archive: Archive
) -> DataFrame:
    """Return each prompt session command with its answer."""
    requests = build_session_requests(build_call_requests(calls, archive), prompt_lines)
    return answer_requests(requests, archive.stored()).select(
        "prompt_id", "call_id", "verb", "answer_count", "answer"
    )


def count_searched_terms(
    calls: DataFrame, prompt_lines: DataFrame, archive: Archive
) -> DataFrame:
    """Count requests per ``index_file`` and ``term``; ``is_miss`` flags terms not in the file."""
    call_requests = build_call_requests(calls, archive)
    requests = call_requests.select(*_REQUEST_COLUMNS).union(
        build_session_requests(call_requests, prompt_lines).select(*_REQUEST_COLUMNS)
    )
    indexed_terms = archive.lists.select(
        "index_file", col("object_type").alias("term"), lit(False).alias("is_miss")
    )
    return (
        requests.withColumn(
            "term", explode(array_union("include_types", "exclude_types"))
        )
        .groupBy("index_file", "term")
        .agg(F.count("*").alias("requests"))
        .join(indexed_terms, ["index_file", "term"], "left")
        .fillna({"is_miss": True})
    )


def aggregate_search_demand(term_counts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`count_searched_terms` by term."""
    return term_counts.groupBy("term").agg(
        F.sum("requests").alias("requests"),
        F.count("*").alias("index_files"),
        F.sum(when(col("is_miss"), col("requests")).otherwise(0)).alias("misses"),
    )


def _build_list_answers(posting_lists: DataFrame) -> DataFrame:
    return concat_sorted(posting_lists, ["question"], "object_type", ", ")


def _build_stats_answers(posting_lists: DataFrame) -> DataFrame:
    count = size("document_ids")
    entries = posting_lists.withColumns(
        {"entry": concat_ws(": ", "object_type", count), "rarity": -count}
    )
    answers = concat_sorted(
        entries, ["question"], "entry", "; ", order=["rarity", "first_line_id"]
    )
    document_counts = (
        posting_lists.select(
            "question", explode_outer("document_ids").alias("document_id")
        )
        .groupBy("question")
        .agg(count_distinct("document_id").alias("value_count"))
    )
    return answers.drop("value_count").join(document_counts, "question")
