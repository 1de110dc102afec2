"""Normalize chat records with different layouts into canonical turns using only column expressions.

A record's nested field paths, such as ``messages[].role``, are hashed into a schema fingerprint.
The fingerprint selects a declared layout, whose rules map fields to roles and texts.
To support another dataset, add a :class:`Layout`; no new parsing code is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, VariantType

_ARRAY_WILDCARD = "[]"
_PARAGRAPH_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class TurnRule:
    """A rule for extracting a turn from a record, or from every element of the array at ``each``.

    Non-empty values at the ``texts`` paths are joined with blank lines. The role is either fixed
    or read from ``role_field``.
    """

    texts: Sequence[str]
    role: str | None = None
    role_field: str | None = None
    each: str | None = None

    @property
    def paths(self) -> set[str]:
        """The field paths this rule reads, relative to the record root."""
        prefix = f"{self.each}{_ARRAY_WILDCARD}." if self.each else ""
        return {prefix + path for path in (*self.texts, self.role_field) if path}


@dataclass(frozen=True)
class Layout:
    """A named record schema with extraction rules, optional field paths and a role name mapping."""

    name: str
    rules: Sequence[TurnRule]
    optional: Sequence[str] = ()
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> set[str]:
        """All field paths read by this layout's rules."""
        return set().union(*(rule.paths for rule in self.rules))

    def shapes(self) -> Iterator[tuple[str, ...]]:
        """Yield the sorted field paths for every combination of optional fields."""
        for num_omitted in range(len(self.optional) + 1):
            for omitted in combinations(self.optional, num_omitted):
                yield tuple(sorted(self.paths.difference(omitted)))


def _single_turn_layout(
    name: str, prompt_paths: Sequence[str], response_path: str, system: str = "system"
) -> Layout:
    rules = [
        TurnRule([system], "system"),
        TurnRule(prompt_paths, "user"),
        TurnRule([response_path], "assistant"),
    ]
    return Layout(name, rules, optional=[system, *prompt_paths[1:]])


def _multi_turn_layout(
    name: str, array_path: str, role_path: str, text_path: str, **roles: str
) -> Layout:
    rules = [
        TurnRule(["system"], "system"),
        TurnRule([text_path], role_field=role_path, each=array_path),
    ]
    return Layout(name, rules, optional=["system"], roles=roles)


# Common layouts of published chat and instruction datasets.
LAYOUTS = (
    _single_turn_layout("prompt_completion", ["prompt"], "completion"),
    _single_turn_layout("prompt_response", ["prompt"], "response"),
    _single_turn_layout("instruction_output", ["instruction", "input"], "output"),
    _single_turn_layout("instruction_response", ["instruction", "context"], "response"),
    _single_turn_layout(
        "question_response", ["question"], "response", system="system_prompt"
    ),
    _multi_turn_layout("messages", "messages", "role", "content"),
    _multi_turn_layout("message_parts", "messages", "role", "content[].text"),
    _multi_turn_layout(
        "speakers", "conversations", "from", "value", human="user", gpt="assistant"
    ),
    Layout("single_turn", [TurnRule(["text"], role_field="role")]),
)


def apply_layouts(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Detect each record's layout and extract its turns, without a shuffle.

    ``records`` has ``conv_id``, the record's ``position`` in its conversation, and the ``record``
    as a JSON string, variant or struct; other columns are ignored. Returns ``conv_id``,
    ``position``, ``paths``, ``layout`` and ``turns``, an array of ``role`` and ``text`` structs.

    The fingerprint excludes fields that no layout reads. If no layout matches, the lookup is retried
    without null fields, to support tables that union several layouts. If that also fails, or the
    record is null or invalid JSON, ``layout`` and ``turns`` are null. A null role or text becomes
    an empty string, and a turn that reads only optional fields is dropped if its text is empty.
    """
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    max_depth = max(
        1 + path.count(".") + path.count(_ARRAY_WILDCARD) for path in known_paths
    )
    layout_map = _layout_lookup_map(layouts)

    def match_layout(leaves: Column) -> Column:
        return layout_map[
            _fingerprint(array_intersect(leaves["path"], lit(known_paths)))
        ]

    leaves, record = col("leaves"), col("record")
    non_null_leaves = F.filter(leaves, lambda leaf: ~leaf["is_null"])
    turns = (
        when(col("layout") == layout.name, _extract_turns(record, layout))
        for layout in layouts
    )
    return (
        records.select("conv_id", "position", _as_variant(records).alias("record"))
        .withColumn("leaves", _extract_leaf_paths(record, max_depth))
        .withColumn(
            "layout", coalesce(match_layout(leaves), match_layout(non_null_leaves))
        )
        .select(
            "conv_id",
            "position",
            sort_array(array_distinct(leaves["path"])).alias("paths"),
            "layout",
            coalesce(*turns).alias("turns"),
        )
    )


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per turn with ``conv_id``, ``position``, ``place``, ``role`` and ``text``.

    ``place`` is the turn's index within its record. Records that match no layout are dropped;
    use :func:`layout_report` to find them.
    """
    turns = posexplode(coalesce("turns", array())).alias("place", "turn")
    exploded = apply_layouts(records, layouts).select("conv_id", "position", turns)
    return exploded.select("conv_id", "position", "place", "turn.*")


def layout_report(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Count ``records`` by field ``paths`` and detected ``layout`` (null if unmatched)."""
    return (
        apply_layouts(records, layouts)
        .groupBy("paths", "layout")
        .agg(count("*").alias("records"))
    )


def _as_variant(records: DataFrame) -> Column:
    data_type = records.schema["record"].dataType
    if isinstance(data_type, StringType):
        return try_parse_json("record")
    return (
        col("record")
        if isinstance(data_type, VariantType)
        else to_variant_object("record")
    )


def _fingerprint(paths: Column) -> Column:
    return xxhash64(sort_array(paths))


def _layout_lookup_map(layouts: Sequence[Layout]) -> Column:
    """Build a constant map from schema fingerprint to layout name."""
    layout_names: dict[tuple[str, ...], str] = {}
    for layout in layouts:
        for shape in layout.shapes():
            if layout_names.setdefault(shape, layout.name) != layout.name:
                raise ValueError(
                    f"{layout_names[shape]} and {layout.name} both match the fields {shape}"
                )
    entries = (
        (_fingerprint(lit(list(shape))), lit(name))
        for shape, name in layout_names.items()
    )
    return create_map(*chain.from_iterable(entries))


def _extract_leaf_paths(record: Column, max_depth: int) -> Column:
    """Flatten up to ``max_depth`` levels into ``path``, ``value`` and ``is_null`` structs."""

    def make_node(path: Column, value: Column) -> Column:
        is_null = value.isNull() | is_variant_null(value)
        return struct(
            path.alias("path"), value.alias("value"), is_null.alias("is_null")
        )

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = transform(
            map_entries(try_variant_get(value, "$", "map<string,variant>")),
            lambda entry: make_node(concat_ws(".", path, entry["key"]), entry["value"]),
        )
        items = transform(
            try_variant_get(value, "$", "array<variant>"),
            lambda item: make_node(concat_ws("", path, lit(_ARRAY_WILDCARD)), item),
        )
        return coalesce(fields, items, array(parent))

    root = array(make_node(lit(None).cast("string"), record))
    levels = sequence(lit(1), lit(max_depth))
    leaves = aggregate(
        levels, root, lambda nodes, _: flatten(transform(nodes, expand_node))
    )
    return F.filter(leaves, lambda leaf: leaf["path"].isNotNull())


def _extract_turns(record: Column, layout: Layout) -> Column:
    def apply_rule(rule: TurnRule) -> Column:
        nodes = _items(record, rule.each) if rule.each else array(record)
        turns = transform(nodes, lambda node: _extract_turn(node, rule, layout.roles))
        is_optional = rule.paths.issubset(layout.optional)
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if is_optional else turns
        )

    return concat(*map(apply_rule, layout.rules))


def _extract_turn(
    node: Column, rule: TurnRule, role_mapping: Mapping[str, str]
) -> Column:
    role = raw_role = (
        _extract_values(node, rule.role_field)[0] if rule.role_field else lit(rule.role)
    )
    for source_name, canonical_name in role_mapping.items():
        role = when(raw_role == source_name, canonical_name).otherwise(role)
    parts = concat(*(_extract_values(node, path) for path in rule.texts))
    text = array_join(array_remove(parts, ""), _PARAGRAPH_SEPARATOR)
    return struct(coalesce(role, lit("")).alias("role"), text.alias("text"))


def _extract_values(node: Column, path: str) -> Column:
    """Return the values at ``path`` as an array of strings, expanding any array wildcards."""
    array_path, wildcard, suffix = path.partition(_ARRAY_WILDCARD)
    if not wildcard:
        return array(try_variant_get(node, f"$.{path}".rstrip("."), "string"))
    subpath = suffix.removeprefix(".")
    return flatten(
        transform(_items(node, array_path), lambda item: _extract_values(item, subpath))
    )


def _items(node: Column, path: str) -> Column:
    return coalesce(try_variant_get(node, f"$.{path}", "array<variant>"), array())
