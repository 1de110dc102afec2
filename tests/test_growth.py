"""Correctness and shuffle scaling tests for jobs whose naive implementation is all-pairs."""

from random import Random

import pytest

from clipdex.learning.missing_types import suggest_types
from clipdex.operators.associations import type_groups
from clipdex.operators.similarity import similar_documents
from tests.support import assert_rows, create_dataframe, count_shuffled_rows


def postings(spark, clips):
    rows = [
        ("feed", f"d{n:04}", f"t{type_id:04}")
        for n, type_ids in enumerate(clips)
        for type_id in type_ids
    ]
    return create_dataframe(
        spark, "feed string, document_id string, object_type string", rows
    )


def crowded_feed(size):
    rng = Random(size)
    return [rng.sample(range(18), 10) for _ in range(size)]


@pytest.mark.parametrize(
    ("job", "clips"),
    [
        pytest.param(similar_documents, crowded_feed, id="similar_documents"),
        pytest.param(type_groups, lambda size: [range(size)] * 2, id="type_groups"),
        pytest.param(
            lambda df: suggest_types(df, 5),
            lambda size: [range(size)] * 3,
            id="suggest",
        ),
    ],
)
def test_shuffled_rows_scale_roughly_linearly_with_input_size(spark, job, clips):
    def measure_shuffle(size):
        return count_shuffled_rows(
            spark, lambda: job(postings(spark, clips(size))).collect()
        )

    assert measure_shuffle(2000) < 2.5 * measure_shuffle(1000)


def test_nearest_neighbours_are_exact_across_type_set_sizes(spark):
    rng = Random(8)
    clips = [set(rng.sample(range(16), rng.randint(3, 14))) for _ in range(300)]
    clips += [set(range(rng.randint(0, 3), rng.randint(253, 260))) for _ in range(20)]
    expected = []
    for n, clip in enumerate(clips):
        scored = [
            (-len(clip & other) / len(clip | other), m) for m, other in enumerate(clips)
        ]
        top_matches = sorted(
            pair for pair in scored if pair[1] != n and pair[0] <= -0.5
        )[:3]
        expected += [
            ("feed", f"d{n:04}", rank, f"d{m:04}", -neg_jaccard)
            for rank, (neg_jaccard, m) in enumerate(top_matches, 1)
        ]
    assert_rows(similar_documents(postings(spark, clips)), expected)
