"""Shrink JSON to fit the two non-configurable limits of Spark's parser.

The parser rejects keys longer than 50,000 characters and cannot return values nested more than
1,000 levels deep. Only text that may exceed either limit is tokenized and rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    rtrim,
    sha2,
    size,
    struct,
    transform,
    translate,
    when,
)

from clipdex.functions import strict_json
from clipdex.functions.evaluation import let

_MAX_KEY_BYTES = 20_000
_MAX_NESTING_DEPTH = 900

# Matches a string with an optional trailing colon, a run without strings or brackets, or a bracket.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:[ \t\r\n]*+:)?|[^"\[\]{}]++|.'


def shrink_to_parser_limits(text: Column) -> Column:
    """Return a struct of parseable ``text`` with the same structure and its ``long_keys``.

    Each long key is replaced by its hash, which :func:`restore_key` maps back. Content nested
    deeper than 900 levels is validated and then dropped. Invalid JSON stays invalid.
    """
    bracket_count = octet_length(text) - octet_length(translate(text, "[{", ""))
    may_exceed_limits = (octet_length(text) > 2 * _MAX_NESTING_DEPTH) & (
        (octet_length(text) > _MAX_KEY_BYTES) | (bracket_count > _MAX_NESTING_DEPTH)
    )

    def shrink(tokens: Column) -> Column:
        long_keys = transform(F.filter(tokens, _is_long_key), _decode_key)
        return _result_struct(
            let(transform(tokens, _hash_long_key), _truncate_nesting), long_keys
        )

    return when(
        may_exceed_limits, let(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), shrink)
    ).otherwise(_result_struct(text, array().cast("array<string>")))


def restore_key(key: Column, long_keys: Column) -> Column:
    """Restore a key hashed by :func:`shrink_to_parser_limits`, leaving other keys unchanged."""
    return coalesce(get(F.filter(long_keys, lambda k: sha2(k, 256) == key), 0), key)


def _result_struct(text: Column, long_keys: Column) -> Column:
    return struct(text.alias("text"), long_keys.alias("long_keys"))


def _is_long_key(token: Column) -> Column:
    return (
        (octet_length(token) > _MAX_KEY_BYTES)
        & token.startswith('"')
        & token.endswith(":")
    )


def _decode_key(token: Column) -> Column:
    """Decode a key token, or return null if it is not a valid JSON string."""
    json_array = concat(lit("["), rtrim(token, lit(":")), lit("]"))
    return get(from_json(json_array, "array<string>", strict_json.OPTIONS), 0)


def _hash_long_key(token: Column) -> Column:
    hashed_key = concat(lit('"'), sha2(_decode_key(token), 256), lit('":'))
    return coalesce(when(_is_long_key(token), hashed_key), token)


def _truncate_nesting(tokens: Column) -> Column:
    """Join the tokens, emptying containers beyond the depth limit if the JSON is well formed."""

    def make_state(depth: Column, index: Column, bounds: Column) -> Column:
        return struct(depth.alias("depth"), index.alias("place"), bounds.alias("cuts"))

    def update_state(acc: Column, token: Column) -> Column:
        delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        depth = acc["depth"] + delta
        index = acc["place"]
        bounds = acc["cuts"]
        crosses_limit = (delta != 0) & (
            least(depth, acc["depth"]) == _MAX_NESTING_DEPTH
        )
        return make_state(
            depth,
            index + 1,
            when(crosses_limit, array_append(bounds, index)).otherwise(bounds),
        )

    def drop_deep_tokens(bounds: Column) -> Column:
        def should_keep(_: Column, index: Column) -> Column:
            preceding_count = size(F.filter(bounds, lambda bound: bound < index))
            return (preceding_count % 2 == 0) | array_contains(bounds, index)

        return array_join(F.filter(tokens, should_keep), "")

    initial_state = make_state(lit(0), lit(0), array().cast("array<int>"))
    bounds = aggregate(tokens, initial_state, update_state)["cuts"]
    text = array_join(tokens, "")
    return when(
        strict_json.is_well_formed(text), let(bounds, drop_deep_tokens)
    ).otherwise(text)
