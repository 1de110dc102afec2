"""Small input tables covering edge cases: nulls, duplicates, ties, hot keys and malformed text.

All data is synthetic, including the prompt lines and the corrupted files.
"""

from __future__ import annotations

import math
from random import Random

from tests.support import timestamp_at, make_json_record

NBSP = "\N{NO-BREAK SPACE}"
COMMON_TYPES = [
    "person",
    "person",
    "person",
    "vehicle",
    "vehicle",
    "door",
    "dumpster",
    "dog",
]
EDGE_CASE_TYPES = [
    "Person",
    " person",
    f"door{NBSP}",
    "box, large",
    'pipe 6"',
    "#7",
    "rack\\left",
    "se\N{LATIN SMALL LETTER N WITH TILDE}al",
    "sen\N{COMBINING TILDE}al",
    "\N{BICYCLE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER B}ox",
    "x" * 260,
    "null",
    "-",
]
PARTS = [f"part_{i}" for i in range(40)]
CLIPS = [f"clip-{i}" for i in range(60)]
EDGE_CASE_IDS = [
    "",
    "unknown",
    " clip-1",
    "a,b",
    'the "best"',
    "#1",
    "\N{BICYCLE}",
    "\N{FULLWIDTH TILDE}",
]
CONFIDENCES = [
    None,
    math.nan,
    math.inf,
    -0.1,
    0.0,
    0.3,
    0.49999999999,
    0.5,
    0.9,
    1.0,
    1.5,
    1e39,
]
WORDS = [
    "ba",
    "ba",
    "bo",
    "Spark",
    "SPARK,",
    "sparks",
    "tor-bane",
    "t123",
    "ЗУРМАК",
    "映車門",
    "d'a",
]

MALFORMED_LINES = [
    None,
    "",
    NBSP,
    "WARN dropped",
    '{"meta": {"a": 1}',
    "{} junk",
    "{'meta': {}}",
]
WRONG_SHAPE_LINES = ["[]", "null", '{"meta": null}', '{"types": {"1": "person"}}']
SPARSE_LINES = [
    "{}",
    '{"meta": {"clip-3": 1}}',
    '{"types": {"1": {"type": 5}, "2": {"type": true}}}',
]


def build(seed: int = 7) -> dict[str, list]:
    """Generate all input tables as lists of rows, keyed by table name."""
    rng = Random(seed)
    detections = _generate_detections(rng)
    index_lines = _generate_index_lines(rng)
    return {
        "detection_lines": _generate_detection_lines(rng),
        "detections": detections + rng.choices(detections, k=40) + [detections[0]] * 30,
        "detection_reviews": _generate_reviews(rng, detections),
        "index_lines": index_lines,
        "stats_lines": _generate_stats_lines(rng, index_lines),
        "search_calls": _generate_search_calls(rng),
        "prompt_lines": _generate_prompt_lines(rng),
        "saved_queries": _generate_saved_queries(rng),
        "document_changes": _generate_document_changes(rng),
        "clip_notes": [
            (
                i,
                rng.choice([None, *CLIPS[:9]]),
                timestamp_at(i % 50),
                _random_text(rng, 30),
            )
            for i in range(80)
        ],
        "word_queries": [
            *((i, _random_text(rng, 3), _random_text(rng, 1)) for i in range(40)),
            (40, "bo spa", None),
            (41, "?!", "bo"),
        ],
        "documents": [(i * 7 - 30, _random_text(rng, 30)) for i in range(60)],
    }


def _random_type(rng: Random) -> str:
    return rng.choice(rng.choices([COMMON_TYPES, EDGE_CASE_TYPES, PARTS], [7, 2, 1])[0])


def _random_document_id(rng: Random) -> str:
    return rng.choice(rng.choices([CLIPS, ["live"], EDGE_CASE_IDS], [5, 3, 1])[0])


def _random_terms(rng: Random) -> list | None:
    choices = [
        *COMMON_TYPES * 2,
        "Person",
        "persn",
        "vehicel",
        "hovercraft",
        "part_1",
        "",
        None,
    ]
    return rng.choice([None, *(rng.choices(choices, k=n) for n in (0, 1, 1, 2, 2, 3))])


def _random_text(rng: Random, max_words: int) -> str | None:
    words = rng.choices(WORDS, k=rng.randint(0, max_words))
    return None if rng.random() < 0.1 else rng.choice([" ", ", ", "\n"]).join(words)


def _generate_detection_lines(rng: Random) -> list:
    rows = []
    for line_id in range(400):
        feed = rng.choice(["clean", "clean", "sloppy", "broken", "silent"])
        scores = [*CONFIDENCES[1:], " 0.7 ", True] + (
            [None, "high"] if feed == "sloppy" else []
        )
        object_types = [_random_type(rng) for _ in range(6)] + [
            None,
            "",
            0,
            "sign\tpost",
            "two\nlines",
        ]
        count = rng.randint(0, 4)
        objects = [(rng.choice(object_types), rng.choice(scores)) for _ in range(count)]
        line = make_json_record(_random_document_id(rng), *objects)
        if feed == "silent":
            line = rng.choice(MALFORMED_LINES)
        elif rng.random() < 0.2:
            line = rng.choice(
                MALFORMED_LINES + SPARSE_LINES + WRONG_SHAPE_LINES * (feed == "broken")
            )
        for copy_index in range(rng.choice([1, 1, 1, 2])):
            day = rng.randint(0, 3)
            run = rng.choice([1, 1, 2, 3])
            rows.append(
                (
                    2 * line_id + copy_index,
                    feed,
                    f"{feed}/{day}",
                    run,
                    timestamp_at(day * 86400),
                    line,
                )
            )
    return rows


def _generate_detections(rng: Random) -> list:
    pairs = [(_random_document_id(rng), _random_type(rng)) for _ in range(600)]
    pairs += [(None, "person"), ("clip-1", None), ("clip-1", "")]
    pairs += [(f"wide-{n}", part) for n in range(7) for part in rng.sample(PARTS, 33)]
    pairs += [
        (f"medium-{n}", part)
        for n in range(12)
        for part in rng.sample(PARTS[:11], 5 + n // 2)
    ]
    pairs += [(f"twin-{n}", part) for n in range(6) for part in PARTS[:10]]
    rng.shuffle(pairs)
    rows = []
    for detection_id, (document_id, object_type) in enumerate(pairs):
        feed = rng.choice(["north", "south"]) if document_id in CLIPS[:20] else "north"
        confidence = rng.choice([rng.choice(CONFIDENCES), round(rng.random(), 2)])
        seen_at = timestamp_at(rng.choice([0, 3600, 7000]) + 60 * rng.randint(0, 30))
        seen_at = rng.choice([None, timestamp_at(60.000001), *[seen_at] * 18])
        landed_at = timestamp_at(rng.randint(0, 40) * 7200)
        rows.append(
            (
                detection_id,
                feed,
                document_id,
                object_type,
                confidence,
                seen_at,
                landed_at,
            )
        )
    return rows


def _generate_reviews(rng: Random, detections: list) -> list:
    rows = [(0, -5, True, timestamp_at(0))]
    for review_id, detection in enumerate(rng.choices(detections, k=1200), 1):
        is_correct = rng.random() < 1.3 * (detection[4] or 0)
        label = None if rng.random() < 0.1 else is_correct
        rows.append(
            (review_id, detection[0], label, timestamp_at(rng.randint(0, 20) * 86400))
        )
    return rows


def _generate_index_lines(rng: Random) -> list:
    lines = [
        ("unusable.tsv", line) for line in (None, "", "plain", "solo\t", "\tclip-1")
    ]
    lines += [("hollow.tsv", "door\t\tcleared"), ("doomed.tsv", "door\tclip-0")]
    lines += [("large.tsv", "person\t" + ",".join(f"long-{i}" for i in range(300)))]
    lines += [("large.tsv", "dog\tlong-0,long-99")]
    for _ in range(200):
        ids = [_random_document_id(rng) for _ in range(rng.randint(0, 14))]
        line = f"{_random_type(rng)}\t{','.join(rng.choice([ids, sorted(set(ids))]))}"
        line = rng.choice(
            [line, line, line, f"{NBSP}{line} ", f"{line}\textra", None, "plain"]
        )
        lines.append((f"site/{rng.randint(0, 3)}.tsv", line))
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_stats_lines(rng: Random, index_lines: list) -> list:
    def quote_field(field: str) -> str:
        return '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'

    lines = [("orphan.tsv", "door,clip-1,0.5,1"), ("hollow.tsv", None)]
    for _, index_file, index_line in index_lines:
        if index_file in ("site/0.tsv", "site/1.tsv") and "\t" in (index_line or ""):
            mean = rng.choice(
                ["0.5", "0.25", "5E-1", ".75", '"1"', "Infinity", "", "NaN", " 1"]
            )
            count = rng.choice(["1", "2", "30", "007", "4", "0", "-1", "1.0", "1,1"])
            line = ",".join(
                [*map(quote_field, index_line.split("\t")[:2]), mean, count]
            )
            header = "object_type,documents,avg_confidence,total_instances"
            lines.append((index_file, rng.choice([*[line] * 6, line[:-9], header])))
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_search_calls(rng: Random) -> list:
    files = ["site/0.tsv"] * 3 + [
        "site/1.tsv",
        "unusable.tsv",
        "hollow.tsv",
        "missing.tsv",
    ]
    rows = []
    for call_id in range(120):
        single_term = rng.choice([None, None, "", "person", "Dor", "x" * 259])
        options = (
            rng.random() < 0.15,
            single_term,
            _random_terms(rng),
            _random_terms(rng),
        )
        if call_id < 30:
            options = (False, None, rng.choice([None, [], [None]]), None)
        rows.append((call_id, rng.choice(files), timestamp_at(call_id), *options))
    return rows


def _generate_prompt_lines(rng: Random) -> list:
    verbs = [
        "search",
        "AND",
        "or",
        "not",
        "Not",
        "list",
        "stats",
        "help",
        "find",
        "",
    ] * 3
    arguments = [
        "person",
        "vehicle",
        "door",
        "-",
        "-",
        "person,door",
        "dog,",
        "senal",
        "DOORS",
    ]
    rows = []
    for prompt_id in range(300):
        tokens = [rng.choice([*verbs, "quit", "EXIT"])]
        tokens += rng.choices(arguments, k=rng.choice([0, 1, 1, 2, 2, 3]))
        line = (
            None if rng.random() < 0.03 else rng.choice([" ", NBSP, " \t"]).join(tokens)
        )
        rows.append((prompt_id, rng.randint(-1, 34), timestamp_at(prompt_id), line))
    return rows + rows[:40]


def _generate_saved_queries(rng: Random) -> list:
    verbs = ["search", "and", "AND", "or", "or", "not", "Not", "near", None]
    return [
        (
            query_id,
            rng.choice([None, query_id // 2]),
            rng.choice(verbs),
            _random_terms(rng),
            _random_terms(rng),
            rng.choice([None, None, 0.5, 0.9, -1.0, math.nan]),
        )
        for query_id in range(90)
    ]


def _generate_document_changes(rng: Random) -> list:
    changes = [(f"chain-{n}", "rename", f"chain-{n + 1}") for n in range(20)]
    changes += [("loop-0", "rename", "loop-1"), ("loop-1", "rename", "loop-0")]
    changes += [
        ("clip-59", "rename", "loop-0"),
        ("clip-0", "remove", None),
        ("", "remove", None),
    ]
    for _ in range(50):
        change_kind = rng.choice(["rename", "rename", "rename", "remove", "REMOVE"])
        document_id = _random_document_id(rng)
        changes.append(
            (
                document_id,
                change_kind,
                rng.choice([None, "chain-3", _random_document_id(rng)]),
            )
        )
    rows = [
        (
            change_id,
            *change,
            timestamp_at(600 * rng.randint(0, 8)),
            timestamp_at(rng.randint(0, 40) * 7200),
        )
        for change_id, change in enumerate(changes)
    ]
    return rows + rows[::5]
