"""Tests for JSON Lines parsing. All input lines, including the corrupt ones, are synthetic."""

import json
import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import arrays_zip, col, isnull, sort_array, to_json

from clipdex.functions.decoded_records import decoded_reading
from clipdex.functions.record_rules import (
    parse_record_strict,
    preparse_line,
    parse_record_fast,
)
from clipdex.functions.text import WHITE_SPACE
from clipdex.operators.records import (
    extract_object_pairs,
    parse_lines,
    extract_scored_pairs,
)
from tests.support import assert_rows, create_dataframe


def parse_raw_lines(spark, lines):
    return parse_lines(
        create_dataframe(spark, "raw_line string", [(line,) for line in lines])
    )


def make_record_with_fields(fields):
    return '{"meta": {"d": 1}, "types": {"o": {' + fields + "}}}"


def test_whitespace_matches_python_isspace():
    assert WHITE_SPACE == "".join(filter(str.isspace, map(chr, range(0x110000))))


def test_classifies_lines(spark):
    lines_by_class = {
        "blank": [None, "", WHITE_SPACE],
        "malformed": [
            "hello",
            '{"meta": {"d": 1}',
            "{'meta': {}}",
            "{a: 1}",
            "{null: 1}",
            '{"a": 01}',
            '{"a": 1,}',
            '{"a": "raw\ttab"}',
            '{"a": +Infinity}',
            '{"a": -INF}',
            '{"a": nan}',
            "\N{BYTE ORDER MARK}{}",
            "{} junk",
            "{}{}",
            "{},{}",
            "{}]}",
            '{},{"end":true}]}',
            '1],"values":[{}',
            '{}],"values":[{}',
            '{}],"v\\u0061lues":[{}',
            "{},null]}",
            '{},""]}',
        ],
        "wrong_shape": [
            "null",
            "5",
            "NaN",
            '"{}"',
            "[{}]",
            '{"meta": null}',
            '{"meta": "{}"}',
            '{"meta": {}, "meta": 5}',
            '{"types": [], "x": NaN}',
            '{"types": {"o": null}}',
            '{"types": {"o": "{}"}}',
        ],
        "bad_confidence": [
            make_record_with_fields(f'"confidence": {value}')
            for value in (
                "null",
                '""',
                '"abc"',
                '"true"',
                '"0.5f"',
                '"0x1"',
                "[]",
                '{"p":1,"p":2}',
            )
        ],
        "good": [
            "{}",
            f"{WHITE_SPACE}{{}}{WHITE_SPACE}",
            '{"Meta": 5, "note": "+Infinity, null and \\null"}',
            '{"meta": 5, "meta": {}}',
            '{"types": {"o": 5, "o": {}}}',
            make_record_with_fields('"confidence": "high", "confidence": -Infinity'),
            make_record_with_fields('"confidence": " -NaN "'),
        ],
    }
    expected = [
        (line, line_class)
        for line_class, lines in lines_by_class.items()
        for line in lines
    ]
    result_df = parse_raw_lines(spark, [line for line, _ in expected])
    assert_rows(result_df.select("raw_line", "line_class"), expected)


def test_document_id_is_first_non_counter_key(spark):
    expected = [
        ("{}", "unknown", 0),
        ('{"meta": {"z": 1, "a": 2, "z": 3}}', "z", 2),
        (
            '{"meta": {"types": 1, "OTHER": 1, "Person": 1, "vehicle": 1, "d": null}}',
            "d",
            1,
        ),
        ('{"meta": {"person": 1, "vehicle": {"nested": 1}}}', "unknown", 0),
        ('{"meta": {"Types": 1, "person ": 1}}', "Types", 2),
        ('{"meta": {"": 1}}', "", 1),
        ('{"meta": {"a\\" \\\\": 1}}', 'a" \\', 1),
    ]
    result_df = parse_raw_lines(spark, [line for line, *_ in expected])
    assert_rows(
        result_df.select("raw_line", "document_id", "candidate_count"), expected
    )


def test_object_pairs_exclude_falsy_and_missing_types(spark):
    falsy_types = ["null", "false", "0", "-0", "0.0", "-0.0", "0e5", '""', "[]", "{ }"]
    valid_types = {'"0"': "0", '" "': " ", '"false"': "false"}
    valid_types |= {literal: literal for literal in ("true", "-5", "9" * 45)}
    lines = [
        make_record_with_fields(f'"type": {value}')
        for value in [*falsy_types, *valid_types]
    ] + [make_record_with_fields("")]
    assert_rows(
        extract_object_pairs(parse_raw_lines(spark, lines)),
        [(text, "d") for text in valid_types.values()],
    )


def test_duplicate_keys_use_last_value_and_duplicate_objects_are_kept(spark):
    line = (
        '{"types": {"1": {"type": "a"}, "2": {"type": "b", "type": "c"}, "1": {"type": "z"},'
        ' "3": {"type": "z"}}}'
    )
    assert_rows(
        extract_object_pairs(parse_raw_lines(spark, [line])).select("object_type"),
        ["c", "z", "z"],
    )


def test_threshold_is_inclusive_and_applied_before_float32_cast(spark):
    accepted = {
        "0.5": 0.5,
        "true": 1.0,
        '" 7E-1 "': 0.7,
        '"inf"': math.inf,
        "1e39": math.inf,
    }
    rejected = ["0.49999999999", "false", "NaN", '"nan"', "-Infinity"]
    lines = [
        make_record_with_fields(f'"type": "x", "confidence": {value}')
        for value in [*accepted, *rejected]
    ]
    result_df = extract_scored_pairs(parse_raw_lines(spark, lines), 0.5).select(
        "confidence"
    )
    assert_rows(result_df, [(float(np.float32(value)),) for value in accepted.values()])


def test_invalid_confidence_excludes_line_from_scored_pairs_only(spark):
    records_df = parse_raw_lines(
        spark, ['{"types": {"1": {"type": "x"}, "2": {"confidence": null}}}']
    )
    assert_rows(extract_scored_pairs(records_df, 0.0), [])
    assert_rows(extract_object_pairs(records_df), [("x", "unknown")])


def test_parser_matches_json_module_on_mutated_lines(spark):
    rng = Random(1)
    lines = [_mutate_line(rng, _generate_random_record(rng)) for _ in range(6000)]
    seen_classes = set()
    for row in parse_raw_lines(spark, lines).collect():
        seen_classes.add(row.line_class)
        expected_class, objects = _decode(row.raw_line)
        if objects is None:
            assert row.line_class == expected_class, row.raw_line
            continue
        scores = [_parse_float(obj.get("confidence", 0)) for obj in objects]
        assert sorted(map(repr, row.confidences)) == sorted(
            map(repr, scores)
        ), row.raw_line
        assert row.line_class == (
            "bad_confidence" if None in scores else "good"
        ), row.raw_line
        types = [obj["type"] for obj in objects if obj.get("type")]
        assert len(types) == sum(
            object_type is not None for object_type in row.object_types
        ), row.raw_line
        assert {
            object_type for object_type in types if isinstance(object_type, str)
        } <= set(row.object_types)
    assert seen_classes >= {"malformed", "wrong_shape", "bad_confidence", "good"}


@pytest.mark.parametrize("scored", [True, False])
def test_non_null_fast_parser_results_match_strict_parser(spark, scored):
    rng = Random(9)
    literals = [
        "0",
        "-0",
        "0.0",
        "5",
        "1e2",
        "-.5",
        "true",
        "false",
        "NaN",
        "-Infinity",
        "[]",
        "{}",
    ]
    values = [
        *literals,
        *map(json.dumps, [*literals, "", "0.5f", "0x1p3", "1,5", '"NaN"']),
        '["a"]',
    ]
    lines = [
        make_record_with_fields(f'"type": {a}, "confidence": {b}')
        for a in values
        for b in values
    ]
    lines += [
        _mutate_line(rng, _generate_random_record(rng)).strip() for _ in range(3000)
    ]
    line_col = col("raw_line")
    parsed_df = (
        create_dataframe(spark, "raw_line string", zip(lines))
        .withColumn("parsed", preparse_line(line_col, scored))
        .select(
            line_col,
            parse_record_fast(col("parsed"), line_col, scored),
            parse_record_strict(line_col, scored),
        )
    )
    fast_path_rows = [row for row in parsed_df.collect() if row[1] is not None]
    assert len(fast_path_rows) > 500
    for raw_line, fast_result, strict_result in fast_path_rows:
        assert fast_result == strict_result, raw_line


def test_unscored_parsing_only_reclassifies_bad_confidence_lines(spark):
    rng = Random(8)
    lines = [(_mutate_line(rng, _generate_random_record(rng)),) for _ in range(2000)]
    lines_df = create_dataframe(spark, "raw_line string", lines)
    scored_df = parse_lines(lines_df).replace("bad_confidence", "good", "line_class")
    unscored_df = parse_lines(lines_df, scored=False)
    assert_rows(
        unscored_df.drop("confidences"), scored_df.drop("confidences").collect()
    )


@pytest.mark.parametrize("scored", [False, True])
def test_parses_oversized_records(spark, scored):
    def make_line(key="d", value="1", confidence="1"):
        return (
            '{"meta": {"%s": %s}, "types": {"o": {"type": "car", "confidence": %s}}}'
            % (key, value, confidence)
        )

    long_key = "k" * 60_000
    nested_template = '[{"a": ' * 1100 + "%s" + "}]" * 1100
    expected = {
        make_line(value=f'"{"x" * 21_000_000}"'): "d",
        make_line(confidence="0." + "7" * 1200): "d",
        make_line(confidence="7" * 1200): "d",
        make_line(key=rf"\u00e9{long_key}"): f"é{long_key}",
        make_line(value=f'{{"{long_key}" : null}}'): "d",
        make_line(value=nested_template % '[1, "]", null]'): "d",
        make_line(key=rf"\q{long_key}"): None,
        make_line(value=nested_template % "[1,]"): None,
        make_line(value=nested_template % '"raw\ttab"'): None,
        make_line(value=nested_template % "1") + ', "x": 1': None,
    }
    parsed_df = parse_lines(
        create_dataframe(spark, "raw_line string", zip(expected)), scored=scored
    )
    assert parsed_df.select("line_class", "document_id", "object_types").collect() == [
        ("good", document, ["car"]) if document else ("malformed", None, None)
        for document in expected.values()
    ]


@pytest.mark.parametrize("scored", [True, False])
def test_bulk_parser_matches_jvm_parser(spark, scored):
    # Synthetic input: edge-case values, corrupt records and invalid Unicode.
    rng = Random(10)
    literals = [
        "0",
        "-0",
        "-0.0",
        "5",
        "1e2",
        "1e999",
        "-.5",
        "true",
        "false",
        "null",
        "NaN",
        "[]",
    ]
    literals += ["-Infinity", "+Infinity", "{}", '["a"]', "7" * 400, "7" * 5000]
    strings = [
        *literals,
        "",
        " 0.7 ",
        "1_0",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "\ud83d",
        "\N{BICYCLE}",
    ]
    values = [*literals, *map(json.dumps, strings)]
    keys = [
        "types",
        "Types",
        "PERSON",
        "veh\u0130cle",
        "",
        "a\tb",
        "\udc00",
        "k" * 60_000,
    ]
    lines = [
        make_record_with_fields(f'"type": {a}, "confidence": {b}')
        for a in values
        for b in values
    ]
    lines += [
        json.dumps({"meta": {key_a: 1, key_b: 2}}) for key_a in keys for key_b in keys
    ]
    lines += [
        '{"meta": %s, "types": {"o": %s}}' % (a, b) for a in literals for b in literals
    ]
    lines += [_mutate_line(rng, _generate_random_record(rng)) for _ in range(3000)]
    lines += [*values, "", " \u3000", "\u3000{}\x1c", "\ufeff{}", "{}{}", "[" * 30_000]
    data = [None, b'{"meta": {"\xff": 1}}', *(line.encode() for line in lines)]
    lines_df = create_dataframe(spark, "number int, raw_line binary", enumerate(data))
    lines_df = lines_df.withColumn("raw_line", col("raw_line").cast("string"))

    def parse(bulk):
        parsed_df = parse_lines(lines_df, scored=scored, bulk=bulk)
        objects_col = (
            arrays_zip("object_types", "confidences") if scored else col("object_types")
        )
        document_col = col("document_id").cast("binary")
        scalar_cols = (
            "line_class",
            document_col,
            "candidate_count",
            isnull("confidences"),
        )
        return parsed_df.select(
            "number", *scalar_cols, sort_array(objects_col).cast("string")
        )

    assert_rows(parse(bulk=True), parse(bulk=False).collect())


@pytest.mark.parametrize("scored", [True, False])
def test_loosely_typed_values_are_decoded_without_reparsing(spark, scored):
    # Synthetic input: numeric class IDs as types, and confidences in various formats.
    rng = Random(11)
    tokens = [*"0179.+-eE %,xfd", "inf", "INITY", "Infinity", "NaN", "999"]
    random_strings = [
        "".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(4000)
    ]
    confidences = [
        None,
        True,
        3,
        [0.4],
        {"p": 0.6},
        "high",
        " 0.7 ",
        "-nan",
        "+inf",
        *random_strings,
    ]
    types = [12, -1, 10**30, True, False, None, "", "car"]
    objects = [
        {"type": rng.choice(types), "confidence": value} for value in confidences
    ]
    lines = [None, "", *(json.dumps({"types": {"o": obj}}) for obj in objects)]
    line_col = col("raw_line")
    parsed_df = create_dataframe(spark, "raw_line string", zip(lines)).select(
        line_col,
        to_json(decoded_reading(line_col, scored)),
        to_json(parse_record_strict(line_col, scored)),
    )
    for raw_line, decoded_result, strict_result in parsed_df.collect():
        assert decoded_result == strict_result, raw_line


def _generate_random_record(rng):
    values = ['"a"', '"a\\"b"', '"\\\\"', '"null"', '"{}"', '"1e3"']
    values += ["0.5", "0", "NaN", "null", "true"]

    def make_json_object(keys, value_factory):
        if rng.random() < 0.06:
            return rng.choice([*values, "[]"])
        sampled_keys = rng.choices(keys, k=rng.randint(0, 3))
        return (
            "{"
            + ", ".join(f'"{key}": {value_factory(key)}' for key in sampled_keys)
            + "}"
        )

    def make_detection(_):
        return make_json_object(
            ["type", "confidence", "x"], lambda _: rng.choice(values)
        )

    return make_json_object(
        ["meta", "types", "types"], lambda _: make_json_object("12", make_detection)
    )


def _mutate_line(rng, line):
    for _ in range(rng.choice([0, 0, 1, 2])):
        position = rng.randrange(len(line) + 1)
        insertion = rng.choice(["", "null", *'"\\{}[],: \t-+.eE01'])
        line = line[:position] + insertion + line[position + rng.randint(0, 1) :]
    return line


def _decode(line):
    """Return (line_class, None) for an invalid line, or (None, objects) for a well-formed record."""
    if not line.strip():
        return "blank", None
    try:
        value = json.loads(line)
    except ValueError:
        return "malformed", None
    match {"meta": {}, "types": {}} | value if isinstance(value, dict) else None:
        case {"meta": dict(), "types": dict(objects)} if {
            *map(type, objects.values())
        } <= {dict}:
            return None, list(objects.values())
    return "wrong_shape", None


def _parse_float(value):
    try:
        return float(value)
    except (TypeError, ValueError):
        return None
