"""Column expressions to render canonical turns as training text with a loss mask and parse it back.

Markers inside a text are escaped with a backslash after their first character, and literal
backslashes are doubled. This prevents a text from closing its turn or injecting another, and makes
the round trip lossless.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    lit,
    regexp_replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from clipdex.functions.evaluation import let

_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Template:
    """A chat template: the conversation start marker and each role's opening and closing markers.

    Roles not listed in ``roles`` use the ``other_role`` markers and are rendered as opening marker,
    role, separator, text and closing marker. The loss mask selects the texts of ``trained_role``.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other_role: tuple[str, str, str]
    trained_role: str = "assistant"

    def __post_init__(self):
        markers = self.markers
        if any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError("a marker needs two characters or more, and no backslash")
        first_characters = {marker[0] for marker in markers}
        if any(first_characters.intersection(marker[1:]) for marker in markers):
            raise ValueError(
                "a character that starts a marker must not occur inside one"
            )
        if any(
            marker != other and marker.startswith(other)
            for marker in markers
            for other in markers
        ):
            raise ValueError("no marker may be the beginning of another")
        if len(
            {
                role_markers[0]
                for role_markers in (*self.roles.values(), self.other_role)
            }
        ) <= len(self.roles):
            raise ValueError("every role needs an opening of its own")

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        return sorted({self.begin, *self.other_role}.union(*self.roles.values()))

    def escape(self, text: Column) -> Column:
        """Escape template markers and backslashes in ``text``."""
        patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


DEFAULT_TEMPLATE = Template(
    begin="<s>",
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
)


def format_turns(turns: DataFrame, template: Template = DEFAULT_TEMPLATE) -> DataFrame:
    """Render each canonical turn separately, with no shuffle and no limit on conversation length.

    Returns ``conv_id``, ``position``, ``place``, ``role``, the rendered ``piece``, and the span of
    the escaped text within it: zero-based ``text_start`` and ``text_length``, in code points. A
    null role or text is treated as an empty string. Other columns are ignored.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    role_prefix, role_separator, suffix = map(lit, template.other_role)
    prefix = concat(role_prefix, template.escape(role), role_separator)
    for name, (open_marker, close_marker) in template.roles.items():
        prefix = when(role == name, open_marker).otherwise(prefix)
        suffix = when(role == name, close_marker).otherwise(suffix)
    keys = ["conv_id", "position", "place"]
    parts = turns.select(*keys, role, prefix, template.escape(text), suffix)
    return parts.toDF(*keys, "role", "opening", "escaped", "closing").select(
        *keys,
        "role",
        concat("opening", "escaped", "closing").alias("piece"),
        F.length("opening").alias("text_start"),
        F.length("escaped").alias("text_length"),
    )


def format_conversations(
    turns: DataFrame, template: Template = DEFAULT_TEMPLATE
) -> DataFrame:
    """Build one training example per ``conv_id``, with ``formatted`` text and ``loss_spans``.

    Each span is the zero-based ``start`` and ``length`` of a text to train on, in code points. Turns
    are ordered by ``position`` (nulls last), then ``place``, role and text. Duplicate rows are kept,
    and rows with a null ID form one conversation. Empty input produces no rows.

    Turns are rendered before the shuffle, so a conversation's task only concatenates them, in time
    linear in their size. Each example is a single value and is therefore limited to 2 GB;
    :func:`format_turns` has no such limit.
    """
    start = col("text_start")
    length = col("text_length")
    text = _unescape(substr("piece", start + 1, length))
    preceding_turns = (
        Window.partitionBy("conv_id")
        .orderBy(asc_nulls_last("position"), "place", "role", text)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = len(template.begin) + coalesce(
        F.sum(F.length("piece")).over(preceding_turns), lit(0)
    )
    span = struct((col("offset") + start).alias("start"), length.alias("length"))
    loss_span = when(col("role") == template.trained_role, span)
    rendered_turns = sort_array(collect_list(struct("offset", "piece")))["piece"]
    return (
        format_turns(turns, template)
        .withColumn("offset", offset)
        .groupBy("conv_id")
        .agg(
            concat(lit(template.begin), array_join(rendered_turns, "")).alias(
                "formatted"
            ),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column, template: Template = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted conversation back into an array of ``role`` and ``text`` structs."""
    role_prefix, role_separator, fallback_suffix = template.other_role

    def make_turn(role: Column, escaped: Column) -> Column:
        return struct(role.alias("role"), _unescape(escaped).alias("text"))

    def parse_turn(segment: Column) -> Column:
        role, text = (
            split_part(segment, lit(role_separator), lit(part)) for part in (1, 2)
        )
        result = make_turn(_unescape(_strip_prefix(role, role_prefix)), text)
        for name, (prefix, _) in template.roles.items():
            role_turn = make_turn(lit(name), _strip_prefix(segment, prefix))
            result = when(segment.startswith(prefix), role_turn).otherwise(result)
        return result

    suffixes = [fallback_suffix, *(suffix for _, suffix in template.roles.values())]
    segments = split(
        _strip_prefix(formatted, template.begin), "|".join(map(re.escape, suffixes))
    )
    return transform(array_remove(segments, ""), parse_turn)


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    # UTF-32 is fixed-width, so a span can be sliced by byte offset without scanning earlier text.
    # Prepend a byte order mark (BOM) so the decoder cannot mistake the first character for one.
    def decode_span(encoded: Column, span: Column) -> Column:
        span_bytes = substr(
            encoded, (4 * span["start"] + 1).cast("int"), 4 * span["length"]
        )
        return _unescape(decode(concat(lit(_UTF32_MARK), span_bytes), "UTF-32"))

    return let(
        encode(formatted, "UTF-32"),
        lambda encoded: transform(loss_spans, lambda span: decode_span(encoded, span)),
    )


def _unescape(escaped: Column) -> Column:
    return regexp_replace(escaped, r"(?s)\\(.)", "$1")


def _strip_prefix(text: Column, prefix: str) -> Column:
    return substr(text, lit(len(prefix) + 1))
