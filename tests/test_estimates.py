"""Tests that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from clipdex.operators import sketches
from clipdex.plans import estimates
from clipdex.plans.sql import expand_dependencies
from tests.support import (
    create_dataframe,
    collect_sorted_rows,
    run_duckdb_query,
    get_sample_data_dir,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    data_dirs = {
        "sample": get_sample_data_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def run_exact_query(data_dir, dependencies, sql):
    return run_duckdb_query(
        data_dir, expand_dependencies(f"-- uses: {dependencies}\n{sql}\n")
    )[1]


def test_document_frequency(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        "placed_detections",
        "SELECT object_type, count(DISTINCT landed_at::DATE), count(DISTINCT document_id)"
        " FROM placed_detections GROUP BY ALL",
    )
    approx_rows = collect_sorted_rows(
        estimates.approx_document_frequency(spark, data_dir)
    )
    approx_by_type = {row[0]: row[1:] for row in approx_rows}
    assert len(approx_by_type) == len(exact_rows)
    for object_type, num_days, num_documents in exact_rows:
        assert approx_by_type[object_type] == (
            num_days,
            pytest.approx(num_documents, rel=0.03),
        )


def test_hit_counts(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        "batch_search",
        "SELECT query_id, count(document_id)"
        " FROM saved_queries LEFT JOIN batch_search USING (query_id) GROUP BY ALL",
    )
    approx_counts = dict(
        collect_sorted_rows(estimates.approx_hit_counts(spark, data_dir))
    )
    assert approx_counts == pytest.approx(dict(exact_rows), rel=0.05)


def test_file_routing_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    all_pairs = run_exact_query(
        data_dir,
        "tidy_queries, file_postings",
        "SELECT term, index_file, (term, index_file) IN"
        "   (SELECT (object_type, index_file) FROM file_postings)"
        " FROM (SELECT DISTINCT unnest(wanted || unwanted) AS term FROM tidy_queries),"
        "   (SELECT DISTINCT index_file FROM index_lines)",
    )
    true_pairs = {
        (term, file) for term, file, contains_term in all_pairs if contains_term
    }
    routed_pairs = collect_sorted_rows(estimates.approx_file_routing(spark, data_dir))
    assert len(set(routed_pairs)) == len(routed_pairs)
    assert true_pairs <= set(routed_pairs)
    assert (
        len(routed_pairs) - len(true_pairs)
        <= 0.01 * (len(all_pairs) - len(true_pairs)) + 1
    )


def test_confidence_quantiles(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        "placed_detections",
        "SELECT object_type, list(confidence ORDER BY confidence) FROM placed_detections"
        " WHERE confidence BETWEEN 0 AND 1 GROUP BY ALL",
    )
    approx_rows = collect_sorted_rows(
        estimates.approx_confidence_quantiles(spark, data_dir)
    )
    approx_by_type = {row[0]: row[1:] for row in approx_rows}
    assert len(approx_by_type) == len(exact_rows)
    for object_type, values in exact_rows:
        count, *quantiles = approx_by_type[object_type]
        assert count == len(values)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_frequent_words(spark, as_if_large, data_dir):
    sql = "SELECT word, sum(occurrences) FROM document_words GROUP BY ALL"
    exact_counts = dict(run_exact_query(data_dir, "document_words", sql))
    total = sum(exact_counts.values())
    approx_counts = dict(
        collect_sorted_rows(estimates.approx_frequent_words(spark, data_dir))
    )
    assert {
        word for word, count in exact_counts.items() if count >= 0.001 * total
    } <= set(approx_counts)
    for word, estimate in approx_counts.items():
        assert exact_counts[word] >= 0.0005 * total
        assert abs(estimate - exact_counts[word]) <= 0.00025 * total


def test_related_types(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        "type_pairs",
        "SELECT type_a, type_b, jaccard FROM type_pairs WHERE least(size_a, size_b) >= 5",
    )
    exact_jaccard = {(a, b): jaccard for a, b, jaccard in exact_rows}
    approx_rows = collect_sorted_rows(estimates.approx_related_types(spark, data_dir))
    approx_jaccard = {(a, b): value for a, b, value in approx_rows}
    assert {pair for pair, jaccard in exact_jaccard.items() if jaccard >= 0.3} <= set(
        approx_jaccard
    )
    for pair, estimate in approx_jaccard.items():
        assert (
            exact_jaccard[pair] >= 0.15 and abs(estimate - exact_jaccard[pair]) <= 0.07
        )


def test_estimates_stay_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    id_ranges = {"a": (0, 200_000), "b": (100_000, 300_000), "c": (280_000, 400_000)}
    a_df, b_df, c_df = (
        spark.range(*id_range).select(lit(object_type), F.hex("id"))
        for object_type, id_range in id_ranges.items()
    )
    postings_df = a_df.union(b_df).union(c_df).toDF("object_type", "document_id")
    queries = [
        (1, None, "and", ["a", "b"], None, None),
        (2, None, "or", ["a", "c"], None, None),
        (3, None, "not", None, ["b"], None),
        (4, None, "and", ["a", "c"], None, None),
    ]
    type_sketches = sketches.build_type_sketches(postings_df)
    hits = dict(
        collect_sorted_rows(
            sketches.estimate_hits(
                create_dataframe(spark, "saved_queries", queries), type_sketches
            )
        )
    )
    assert hits == pytest.approx({1: 100_000, 2: 320_000, 3: 200_000, 4: 0}, rel=0.04)
    assert collect_sorted_rows(sketches.find_related_types(postings_df)) == [
        ("a", "b", pytest.approx(1 / 3, abs=0.07))
    ]
