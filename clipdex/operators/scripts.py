"""Run a script of search commands against postings from any source, with one row per result item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from clipdex.operators.calls import ANSWERED_VERBS, parse_commands
from clipdex.operators.joins import Lookup
from clipdex.operators.ordering import add_row_numbers
from clipdex.operators.search import batch_search


def run_script(postings: DataFrame, script: list[str]) -> DataFrame:
    """Run the commands up to the first ``quit``, in one pass per kind of command.

    Returns the 1-based ``command_no`` and ``place``, the ``item`` and the command's ``item_count``.
    Searches return their hits and ``list`` returns the object types, both in ascending order.
    ``stats`` returns the types by descending ``document_count``, with the index's
    ``total_documents``. A command with no results produces one row with ``place`` 0, whose
    ``item_count`` is null if the command is invalid or is not a query. Blank lines count towards
    ``command_no`` but produce no rows.

    Postings may contain duplicates. A null ``document_id`` represents a type with no documents.
    """
    lines = postings.sparkSession.range(1).select(
        posexplode(lit(script).cast("array<string>"))
    )
    verb = col("verb")
    command_no = col("command_no")
    parsed = Lookup(
        parse_commands(
            lines.select(col("pos") + 1, "col").toDF("command_no", "raw_line")
        ),
        quit=F.min(when(verb == "quit", command_no)),
        verbs=collect_set(verb),
    )
    commands = parsed.rows.filter(
        command_no < (parsed.figures["quit"] or len(script) + 1)
    )

    non_null_postings = postings.filter(col("document_id").isNotNull())
    items = batch_search(commands, non_null_postings, by=["command_no"]).toDF(
        "command_no", "item"
    )
    items = items.withColumn("document_count", lit(None).cast("bigint"))
    total_documents = lit(None).cast("bigint")
    if {"list", "stats"}.intersection(parsed.figures["verbs"]):
        items = items.union(_get_types_for_commands(commands, postings))
        total_documents = non_null_postings.agg(count_distinct("document_id")).scalar()

    numbered = add_row_numbers(items, ["command_no"], [desc("document_count"), "item"])
    with_items = numbered.filter(col("place") == 1).select("command_no")
    without_items = commands.filter(verb != "blank").join(
        with_items, "command_no", "anti"
    )
    rows = numbered.unionByName(
        without_items.select("command_no"), allowMissingColumns=True
    )
    return parsed.join_to(rows, ["command_no"]).select(
        "command_no",
        zeroifnull("place").alias("place"),
        "item",
        "document_count",
        when(verb.isin(*ANSWERED_VERBS), zeroifnull("group_size")).alias("item_count"),
        when(verb == "stats", total_documents).alias("total_documents"),
    )


def _get_types_for_commands(commands: DataFrame, postings: DataFrame) -> DataFrame:
    """Return all types per ``list`` or ``stats`` command, with document counts for ``stats``."""
    type_commands = commands.filter(col("verb").isin("list", "stats"))
    return (
        postings.groupBy("object_type")
        .agg(count_distinct("document_id").alias("documents"))
        .withColumn(
            "asking",
            type_commands.agg(collect_list(struct("command_no", "verb"))).scalar(),
        )
        .select(inline("asking"), "object_type", "documents")
        .select(
            "command_no", "object_type", when(col("verb") == "stats", col("documents"))
        )
    )
