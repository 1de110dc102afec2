"""Build and search an inverted word index over a text column.

Each text is one row, so word counts and positions are computed within that row. This produces
complete postings without shuffling individual occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    least,
    left,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from clipdex.functions.evaluation import let
from clipdex.functions.text import tokenize_words
from clipdex.operators.joins import Lookup, join_lookup
from clipdex.operators.matching import (
    ANY_TERM,
    filter_to_query_terms,
    explode_clause_terms,
    match_clauses,
)
from clipdex.operators.ordering import top_n_per_group
from clipdex.sources.workspace import checkpoint


def count_words(texts: DataFrame, text_col: str, *passthrough_cols: str) -> DataFrame:
    """Return one row per text and distinct ``word``, with its ``occurrences``.

    ``text_length`` is the text's word count, and ``is_first`` flags one row per text.
    """
    # After sorting and appending a space to each word, repeats form one run: "a a a " and "b ".
    # Unlike a higher-order array function, the regex supports whole-stage codegen.
    joined_words = concat(array_join("_words", " "), lit(" "))
    runs = regexp_extract_all(joined_words, lit(r"([^ ]++ )\1*+"), 0)
    word = substring_index("_run", " ", 1)
    occurrences = octet_length("_run") / (octet_length(word) + 1)
    return (
        texts.select(
            *passthrough_cols, sort_array(tokenize_words(text_col)).alias("_words")
        )
        .withColumn("text_length", size("_words"))
        .select(
            *passthrough_cols, "text_length", posexplode(runs).alias("_place", "_run")
        )
        .select(
            *passthrough_cols,
            word.alias("word"),
            occurrences.cast("bigint").alias("occurrences"),
            "text_length",
            (col("_place") == 0).alias("is_first"),
        )
    )


def extract_word_positions(
    texts: DataFrame, text_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return one row per text and distinct ``word``, with its sorted, 1-based ``positions``."""
    tokens = transform(
        tokenize_words(text_col),
        lambda word, index: struct(word.alias("word"), (index + 1).alias("position")),
    )
    return texts.select(
        *passthrough_cols, sort_array(tokens).alias("_numbered")
    ).select(*passthrough_cols, inline(_positions_by_word(col("_numbered"))))


def build_word_postings(
    texts: DataFrame, text_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return one row per text and distinct ``word``."""
    return texts.select(
        explode(array_distinct(tokenize_words(text_col))).alias("word"),
        *passthrough_cols,
    )


def build_word_blocks(
    texts: DataFrame, text_col: str, id_col: str, block_texts: int = 2**16
) -> DataFrame:
    """Build the inverted index as one row per ``word`` and block, with sorted text ``ids``.

    A block is at most ``block_texts`` consecutive texts within a partition. This bounds the row
    size for stop words at any corpus size, however sparse the unique ids in ``id_col`` are. Blocks
    are aggregated map-side, so neither texts nor individual postings are shuffled.
    """
    block = call_function("div", monotonically_increasing_id(), lit(block_texts))
    return (
        build_word_postings(texts.withColumn("block", block), text_col, id_col, "block")
        .groupBy("word", "block")
        .agg(sort_array(collect_list(id_col)).alias("ids"))
        .drop("block")
    )


def build_word_posting_lists(blocks: DataFrame) -> DataFrame:
    """Return each word's ``document_count`` and comma-separated ids from :func:`build_word_blocks`.

    Intended for export: each list is a single value, so it is limited to 2 GB. Searches read the
    blocks instead.
    """
    ids = sort_array(flatten(collect_list("ids")))
    return blocks.groupBy("word").agg(
        F.sum(size("ids")).alias("document_count"),
        array_join(ids.cast("array<string>"), ",").alias("documents"),
    )


def compute_word_statistics(texts: DataFrame, text_col: str) -> DataFrame:
    """Compute each word's document frequency, occurrence counts and inverse document frequency."""
    vocabulary = checkpoint(
        count_words(texts, text_col)
        .groupBy("word")
        .agg(
            count("*").alias("document_count"),
            F.sum("occurrences").alias("occurrences"),
            F.max("occurrences").alias("max_occurrences"),
            count_if("is_first").alias("texts_counted"),
        )
    )
    texts_with_words = vocabulary.agg(F.sum("texts_counted")).scalar()
    idf = log(texts_with_words / col("document_count"))
    return vocabulary.drop("texts_counted").withColumn("idf", idf)


def build_word_clauses(queries: DataFrame) -> DataFrame:
    """Build clauses that match any word in ``query_text`` and no word in ``excluded_text``.

    If ``query_text`` has no words, only the exclusions apply.
    """
    return queries.select(
        "query_id",
        array_distinct(tokenize_words("query_text")).alias("wanted"),
        tokenize_words("excluded_text").alias("unwanted"),
    ).withColumn("needed", least(size("wanted"), lit(1)))


def boolean_search(
    queries: DataFrame, texts: DataFrame, text_col: str, id_col: str
) -> DataFrame:
    """Return each query's matching texts, with a ``matched_words`` count and ``has_all`` flag."""
    terms = Lookup(
        explode_clause_terms(
            build_word_clauses(queries).withColumn("wanted_count", size("wanted"))
        )
    )
    words = col("held")
    term_postings = texts.select(
        id_col, array_distinct(tokenize_words(text_col)).alias("held")
    ).select(
        id_col,
        explode(when(size(words) > 0, array_append(words, ANY_TERM))).alias("term"),
    )
    match_count = col("matched")
    return match_clauses(
        terms,
        filter_to_query_terms(term_postings, terms),
        ["query_id", "wanted_count", id_col],
    ).select(
        "query_id",
        id_col,
        match_count.cast("int").alias("matched_words"),
        ((match_count > 0) & (match_count == col("wanted_count"))).alias("has_all"),
    )


def all_words_search(
    queries: DataFrame, texts: DataFrame, text_col: str, *key_cols: str
) -> DataFrame:
    """Return the texts, identified by ``key_cols``, that contain every word in ``query_text``."""
    clauses = (
        build_word_clauses(queries)
        .withColumns(
            {"unwanted": array().cast("array<string>"), "needed": size("wanted")}
        )
        .filter(col("needed") > 0)
    )
    term_postings = build_word_postings(texts, text_col, *key_cols).withColumnRenamed(
        "word", "term"
    )
    terms = Lookup(explode_clause_terms(clauses))
    return match_clauses(
        terms, filter_to_query_terms(term_postings, terms), ["query_id", *key_cols]
    ).drop("matched")


def phrase_search(queries: DataFrame, positions: DataFrame, id_col: str) -> DataFrame:
    """Find exact phrase matches for ``query_text`` in :func:`extract_word_positions` output.

    Each word of a phrase yields candidate start positions, and their intersection gives the
    matches. Group size is bounded by one text's positions for one phrase.
    """
    phrase_words = queries.withColumn("phrase", tokenize_words("query_text")).select(
        "query_id",
        size("phrase").alias("length"),
        posexplode("phrase").alias("offset", "word"),
    )
    starts = transform("positions", lambda position: position - col("offset"))
    starts_per_word = col("votes")
    return (
        join_lookup(positions, phrase_words, ["word"])
        .groupBy("query_id", "length", id_col)
        .agg(collect_list(starts).alias("votes"))
        .filter(size(starts_per_word) == col("length"))
        .withColumn(
            "starts", aggregate(starts_per_word, starts_per_word[0], array_intersect)
        )
        .filter(size("starts") > 0)
        .select(
            "query_id",
            id_col,
            size("starts").cast("bigint").alias("occurrences"),
            array_min("starts").alias("first_position"),
        )
    )


def suggest_completions(
    queries: DataFrame, postings: DataFrame, limit: int = 10
) -> DataFrame:
    """Suggest completions for the last word of each ``query_text``, ranked by document frequency.

    Each word is truncated to only the prefix lengths that occur in the queries, which turns prefix
    matching into an equi-join.
    """
    query_prefixes = queries.select(
        "query_id", try_element_at(tokenize_words("query_text"), lit(-1)).alias("typed")
    ).dropna()
    prefix_lookup = Lookup(query_prefixes.select("typed").distinct())
    prefix_lengths = prefix_lookup.rows.agg(collect_set(F.length("typed"))).scalar()
    word_prefixes = (
        postings.groupBy("word")
        .agg(count("*").alias("text_count"))
        .withColumn("lengths", prefix_lengths)
        .withColumn("length", explode_outer("lengths"))
        .filter(col("length") <= F.length("word"))
        .select("word", "text_count", left("word", "length").alias("typed"))
    )
    top_completions = top_n_per_group(
        prefix_lookup.join_to(word_prefixes, ["typed"], "semi"),
        ["typed"],
        [desc("text_count"), "word"],
        limit,
    )
    return join_lookup(query_prefixes, top_completions, ["typed"]).select(
        "query_id", "place", "word", "text_count"
    )


def _positions_by_word(tokens: Column) -> Column:
    """Group a sorted array of (``word``, ``position``) into an array of (``word``, ``positions``)."""

    def index_if_first(token: Column, index: Column) -> Column:
        return when(~token["word"].eqNullSafe(get(tokens, index - 1)["word"]), index)

    def collect_positions(start: Column, next_start: Column) -> Column:
        length = coalesce(next_start, size(tokens)) - start
        return struct(
            tokens[start]["word"].alias("word"),
            F.slice(tokens, start + 1, length)["position"].alias("positions"),
        )

    return let(
        array_compact(transform(tokens, index_if_first)),
        lambda starts: zip_with(
            starts, F.slice(starts, 2, size(starts)), collect_positions
        ),
    )
