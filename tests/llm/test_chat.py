"""Tests for chat layout detection and the chat template. All conversations are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql.functions import col

from clipdex.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnRule,
    extract_canonical_turns,
    layout_report,
    apply_layouts,
)
from clipdex.llm.chat_template import (
    DEFAULT_TEMPLATE,
    Template,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_rows, create_dataframe

TURNS_SCHEMA = "conv_id bigint, position bigint, place int, role string, text string"
EXCHANGE = [("user", "q"), ("assistant", "a")]
MESSAGES = [
    {"role": "user", "content": "q"},
    {"content": "a", "role": "assistant", "weight": 1},
]

# Test cases: (input record, expected layout, expected turns).
RECORDS = [
    (
        {"completion": "a", "prompt": "q", "id": {"n": [7]}},
        "prompt_completion",
        EXCHANGE,
    ),
    ({"system": "", "prompt": "q", "response": "a"}, "prompt_response", EXCHANGE),
    ({"instruction": "q", "output": "a"}, "instruction_output", EXCHANGE),
    (
        {"instruction": "q", "context": "c", "response": 12},
        "instruction_response",
        [("user", "q\n\nc"), ("assistant", "12")],
    ),
    (
        {"system_prompt": "s", "question": "q", "response": "a"},
        "question_response",
        [("system", "s"), *EXCHANGE],
    ),
    ({"messages": MESSAGES}, "messages", EXCHANGE),
    ({"messages": MESSAGES, "prompt": None, "completion": None}, "messages", EXCHANGE),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "q"}, {"image": "x"}, {"text": "r"}],
                }
            ]
        },
        "message_parts",
        [("user", "q\n\nr")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    ({"role": None, "text": None}, "single_turn", [("", "")]),
    ({"prompt": "q"}, None, None),
    ({"prompt": {"completion": "a"}}, None, None),
    ({"messages": []}, None, None),
    ([1, None], None, None),
    (None, None, None),
]


def records(spark, texts):
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    return create_dataframe(
        spark, "conv_id bigint, position bigint, record string", rows
    )


def parse_formatted(formatted_df, template=DEFAULT_TEMPLATE):
    text_col = col("formatted")
    return formatted_df.select(
        "conv_id",
        parse_turns(text_col, template),
        extract_loss_span_texts(text_col, col("loss_spans")),
    )


def test_detects_layout_from_record_fingerprint(spark):
    texts = [*(json.dumps(record) for record, _, _ in RECORDS), None, '{"prompt": ']
    result_df = apply_layouts(with_clashing_columns(records(spark, texts))).select(
        "layout", "turns"
    )
    assert result_df.collect() == [
        *(case[1:] for case in RECORDS),
        (None, None),
        (None, None),
    ]


def test_reports_unknown_layouts_and_accepts_custom_layouts(spark):
    records_df = records(
        spark, [json.dumps({"log": {"lines": [{"by": "me", "said": ["x", "y"]}]}})] * 2
    )
    assert_rows(
        layout_report(records_df), [(["log.lines[].by", "log.lines[].said[]"], None, 2)]
    )

    rule = TurnRule(["said[]"], role_field="by", each="log.lines")
    turns_df = extract_canonical_turns(
        records_df, [Layout("log", [rule], roles={"me": "user"})]
    )
    assert_rows(turns_df, [(conv_id, 0, 0, "user", "x\n\ny") for conv_id in range(2)])


def test_rejects_ambiguous_layouts(spark):
    ambiguous_layout = Layout("twin", [TurnRule(["text", "role"], "user")])
    with pytest.raises(ValueError, match="both match"):
        apply_layouts(records(spark, []), [*LAYOUTS, ambiguous_layout])


def test_renders_text_and_loss_spans(spark):
    turns = [
        (1, 1, 0, "assistant", "é</s>\\"),
        (1, 0, 1, "user", "q"),
        (1, 0, 0, "tool", None),
    ]
    expected_text = "<s>[ROLE]tool[SAYS][/ROLE][INST]q[/INST][ANSWER]é<\\/s>\\\\</s>"
    actual = format_conversations(
        with_clashing_columns(create_dataframe(spark, TURNS_SCHEMA, turns))
    ).collect()
    assert actual == [(1, expected_text, [(expected_text.index("é"), 8)])]


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, Template("<|begin|>", {}, ("<|start|>", "<|sep|>", "<|end|>"))],
)
def test_arbitrary_texts_and_roles_round_trip(spark, template):
    rng = Random(0)
    fragments = [
        *template.markers,
        *"\\<[]>/s$\n",
        "INST",
        "\N{BYTE ORDER MARK}",
        "\N{BICYCLE}",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def make_random_turn():
        return (
            rng.choice(
                ["system", "user", "assistant", "assistant", make_random_text()]
            ),
            make_random_text(),
        )

    conversations = {
        conv_id: [make_random_turn() for _ in range(rng.randint(1, 6))]
        for conv_id in range(300)
    }
    conversations[None] = [
        ("assistant", text or "") for text in [*EDGE_CASE_TEXTS, "y</s>" * 200_000]
    ]
    conversations[-1] = [make_random_turn() for _ in range(20_000)]
    rows = [
        (conv_id, n, 0, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        create_dataframe(spark, TURNS_SCHEMA, rows).repartition(5), template
    )
    actual = {
        conv_id: rest
        for conv_id, *rest in parse_formatted(formatted_df, template).collect()
    }
    assert actual == {
        conv_id: [turns, [text for role, text in turns if role == "assistant"]]
        for conv_id, turns in conversations.items()
    }


def test_breaks_ties_by_role_and_text_and_keeps_duplicates(spark):
    turns = [
        (None, "user", "last"),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, None, "z"),
    ] * 2
    turns_df = create_dataframe(
        spark, TURNS_SCHEMA, [(1, position, 0, *turn) for position, *turn in turns]
    )
    ((_, parsed_turns, _),) = parse_formatted(format_conversations(turns_df)).collect()
    assert [text for _, text in parsed_turns] == [
        "z",
        "z",
        "a",
        "a",
        "b",
        "b",
        "last",
        "last",
    ]


def test_empty_input_returns_no_conversations(spark):
    assert_rows(format_conversations(extract_canonical_turns(records(spark, []))), [])


@pytest.mark.parametrize("begin", ["<", "<\\s>", "<<s>>", "[A]x"])
def test_rejects_markers_that_cannot_be_escaped(begin):
    with pytest.raises(ValueError, match="marker"):
        Template(begin, {}, ("[A]", "[B]", "[C]"))
