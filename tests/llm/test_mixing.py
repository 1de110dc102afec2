"""Tests for fair-queue source mixing against hand-computed targets and the fairness bound."""

from collections import Counter
from random import Random

import pytest

from clipdex.llm.mixing import MixPlan, assign_cyclic_weights
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns
from tests.support import assert_rows, create_dataframe

MAX_WORDS = 10


def make_weights_df(spark, weights_by_source):
    return create_dataframe(
        spark, "source string, weight double", weights_by_source.items()
    )


def make_corpus_rows(source_sizes):
    """Generate rows of 1 to MAX_WORDS words whose word counts sum to each source's size."""
    rng, rows = Random(0), []
    for source, remaining in source_sizes.items():
        while remaining:
            num_words = min(rng.randint(1, MAX_WORDS), remaining)
            rows.append((len(rows), "word " * num_words, None, source))
            remaining -= num_words
    return rows


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "\N{BICYCLE}", "B", "\N{REPLACEMENT CHARACTER}", "b", ""]
    weights_df = assign_cyclic_weights(
        make_documents_df(spark, [(0, "", None, s) for s in sources]), (5, 2, 1)
    )
    sorted_sources = ["", "B", "b", "\N{REPLACEMENT CHARACTER}", "\N{BICYCLE}", None]
    assert_rows(weights_df, zip(sorted_sources, [5.0, 2.0, 1.0] * 2))


def test_redistributes_unused_budget_of_exhausted_sources_by_weight(spark, as_if_large):
    rows = make_corpus_rows({"small": 200, "middle": 800, "large": 3000, None: 2000})
    weights = {"small": 5.0, "middle": 2.0, "large": 1.0, None: 1.0}
    plan = MixPlan(
        make_documents_df(spark, rows),
        make_weights_df(spark, weights),
        budget_share=1.5,
        max_epochs=2,
    )
    targets = {"small": 400, "middle": 1600, "large": 3500, None: 3500}
    sampled_words = Counter()
    for row in plan.report().collect():
        source = rows[row.doc_id][3]
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (row.size, 2 * row.size)
        sampled_words[source] += row.taken
    assert abs(sampled_words.total() - 9000) <= MAX_WORDS / 2
    assert all(
        abs(sampled_words[source] - target) <= MAX_WORDS
        for source, target in targets.items()
    )

    scheduled_words = Counter()
    for entry in plan.schedule.orderBy("offset").collect():
        assert entry.offset == scheduled_words.total()
        scheduled_words[rows[entry.doc_id][3]] += entry.size
        virtual_times = [
            scheduled_words[s] / weights[s]
            for s in weights
            if scheduled_words[s] < targets[s]
        ] or [0]
        assert max(virtual_times) - min(virtual_times) <= MAX_WORDS


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents_df(spark, make_corpus_rows({"a": 900, "b": 900}))

    def sample_doc_ids(df, seed=0):
        plan = MixPlan(
            df,
            make_weights_df(spark, {"a": 3.0, "b": 1.0}),
            budget_share=0.4,
            seed=seed,
        )
        doc_ids = [row.doc_id for row in plan.rows().collect()]
        assert doc_ids == [
            row.doc_id for row in plan.schedule.orderBy("offset").collect()
        ]
        return doc_ids

    assert (
        sample_doc_ids(docs_df.repartition(3))
        == sample_doc_ids(docs_df)
        != sample_doc_ids(docs_df, seed=1)
    )


def test_handles_edge_case_duplicate_and_unweighted_rows(spark):
    rows = [(None, text, None, "a") for text in [*EDGE_CASE_TEXTS, "w " * 200_000]] * 2
    unweighted_rows = [(1, "left out", None, "b"), (2, "left out", None, "c")]
    docs_df = with_clashing_columns(make_documents_df(spark, rows + unweighted_rows))
    plan = MixPlan(
        docs_df,
        make_weights_df(spark, {"a": 1.0, "b": 0.0}),
        budget_share=9,
        max_epochs=3,
    )
    assert plan.rows().dtypes == docs_df.dtypes
    non_blank_rows = [(text,) for _, text, _, _ in rows if (text or "").strip()]
    assert_rows(plan.rows().select("text"), non_blank_rows * 3)
    report = plan.report().collect()
    assert len(report) == len(rows) + 2
    assert sorted(row for row in report if row.doc_id) == [
        (1, 2, 2, 0.0, 0),
        (2, 2, 2, 0.0, 0),
    ]
