"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import pytest

from clipdex.plans import detections, lines, search, words
from tests.support import get_sample_data_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query, mode="simple"):
        query(spark, get_sample_data_dir("sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        lines.record_document_ids,
        lines.object_pairs,
        lines.scored_pairs,
        lines.build_report,
        lines.unsafe_postings,
        lines.feed_health,
        lines.threshold_sweep,
    ],
)
def test_json_lines_are_scanned_and_parsed_once_in_jvm(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1
    assert plan.count('concat({"values":[, _line') == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [words.word_positions, words.word_boolean_search, words.phrase_search]
)
def test_text_is_tokenized_once(plan_of, query):
    assert plan_of(query).count("lower(body") == 1


def test_search_filters_types_before_first_shuffle(plan_of):
    pre_shuffle_plan = plan_of(search.search_and).rpartition("Exchange")[2]
    assert "IN (person,vehicle)" in pre_shuffle_plan


def test_stored_postings_search_pushes_down_filter_and_shuffles_once(plan_of):
    assert "In(object_type, [person,vehicle])" in plan_of(
        lines.search_stored_postings, "formatted"
    )
    assert plan_of(lines.search_stored_postings).count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [search.batch_search, search.watch_search, detections.threshold_search]
)
def test_no_shuffle_after_query_join_fan_out(plan_of, query):
    post_join_plan, join, _ = plan_of(query).partition("BroadcastHashJoin [term")
    assert join and "Exchange" not in post_join_plan


def test_word_lookup_pushes_filter_down_to_parquet_scan(plan_of):
    assert "EqualTo(word,spark)" in plan_of(words.word_lookup, "formatted")


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    plan_lines = plan_of(detections.top_documents_per_type).splitlines()
    assert any("GroupLimit" in line and line.endswith("Partial") for line in plan_lines)
