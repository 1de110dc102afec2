"""Tests for ML models: holdout accuracy, reproducibility and edge-case handling."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from clipdex.learning import correctness, result_ranking, scenes
from clipdex.learning.labels import is_reviewed_before
from clipdex.learning.related_words import expand_queries, build_word_vectors
from clipdex.plans import learning
from clipdex.plans.learning import HELD_OUT_FROM
from clipdex.plans.sql import expand_dependencies
from clipdex.sources.tables import read_table
from tests.support import (
    assert_rows,
    timestamp_at,
    create_dataframe,
    collect_sorted_rows,
    run_duckdb_query,
    get_sample_data_dir,
)


def get_types_by_document(data_dir):
    """Return each document's object types, ordered by first detection."""
    sql = """-- uses: placed_detections
        SELECT document_id, list(object_type ORDER BY first_id) FROM (
            SELECT document_id, object_type, min(detection_id) AS first_id
            FROM placed_detections GROUP BY ALL
        ) GROUP BY ALL"""
    return dict(run_duckdb_query(data_dir, expand_dependencies(sql))[1])


def test_correctness_model_beats_both_baselines_on_holdout_reviews(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    sql = f"""-- uses: labelled_detections
        SELECT detection_id, confidence, if(detection_id NOT IN (
            SELECT detection_id FROM detection_reviews WHERE reviewed_at < '{HELD_OUT_FROM}'
        ), label, NULL) FROM labelled_detections"""
    detections = run_duckdb_query(data_dir, expand_dependencies(sql))[1]
    scores = dict(
        collect_sorted_rows(
            learning.detection_correctness_model(spark, data_dir, str(tmp_path))
        )
    )
    assert sorted(scores) == sorted(row[0] for row in detections)
    assert all(0 <= score <= 1 for score in scores.values())

    holdout = [row for row in detections if row[2] is not None]
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report.test_detections == len(holdout) >= 200
    assert report.model_error == pytest.approx(
        np.mean([(scores[n] - y) ** 2 for n, _, y in holdout])
    )
    assert report.confidence_error == pytest.approx(
        np.mean([(c - y) ** 2 for _, c, y in holdout])
    )
    assert report.model_error < 0.8 * min(
        report.constant_error, report.confidence_error
    )


def test_correctness_model_ignores_holdout_reviews_and_row_order(spark, awkward_dir):
    detections_df = read_table(spark, awkward_dir, "detections")
    reviews_df = read_table(spark, awkward_dir, "detection_reviews")

    def score(*input_dfs):
        return correctness.score_detections(*input_dfs, HELD_OUT_FROM)

    assert_rows(
        score(
            detections_df.repartition(5),
            reviews_df.filter(is_reviewed_before(HELD_OUT_FROM)),
        ),
        collect_sorted_rows(score(detections_df, reviews_df)),
    )


def test_learned_ranking_beats_confidence_baseline_on_holdout_postings(spark, tmp_path):
    ranked_df = learning.learned_result_ranking(
        spark, get_sample_data_dir("sf0.1"), str(tmp_path)
    )
    scores_by_query = defaultdict(list)
    for query_id, rank, _, score in sorted(ranked_df.collect()):
        scores_by_query[query_id].append(score)
        assert rank == len(scores_by_query[query_id])
    assert all(
        scores == sorted(scores, reverse=True) for scores in scores_by_query.values()
    )

    auc = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "report")).select("method", "auc")
        )
    )
    assert auc["predicted"] > max(auc["best_confidence"], 0.85)


def test_ranking_prioritizes_reviews_over_confidence(spark):
    clips = [("rejected", 0.9), ("unseen", 0.6), ("confirmed", 0.5), ("unrated", None)]
    detections = [
        (n, "f", clip, "car", score, timestamp_at(0), timestamp_at(0))
        for n, (clip, score) in enumerate(clips)
    ]
    reviews = [(1, 0, False, timestamp_at(0)), (2, 2, True, timestamp_at(0))]
    scored_df = result_ranking.score_postings(
        create_dataframe(spark, "detections", detections),
        create_dataframe(spark, "detection_reviews", reviews),
        "2020-01-01",
    )
    queries_df = create_dataframe(
        spark, "saved_queries", [(1, None, "search", ["car"], None, None)]
    )
    assert_rows(
        result_ranking.rank_hits(queries_df, scored_df).select("place", "document_id"),
        enumerate(["confirmed", "unseen", "rejected", "unrated"], 1),
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_scene_clusters_are_compact_with_correct_centroid_distances(
    spark, awkward_dir, tables
):
    data_dir = get_sample_data_dir("sf0.01") if tables == "sample" else awkward_dir
    types_by_document = get_types_by_document(data_dir)
    documents, clusters, distances = zip(
        *collect_sorted_rows(learning.scene_clusters(spark, data_dir))
    )
    assert sorted(documents) == sorted(types_by_document) and set(clusters) == set(
        range(10)
    )
    type_sets = [frozenset(types_by_document[document]) for document in documents]
    assert len(set(zip(type_sets, clusters))) == len(set(type_sets))

    vocabulary = sorted(frozenset.union(*type_sets))
    vectors = np.array(
        [
            [(object_type in types) / len(types) ** 0.5 for object_type in vocabulary]
            for types in type_sets
        ]
    )
    centroids = [
        vectors[np.equal(clusters, cluster)].mean(axis=0) for cluster in range(10)
    ]
    sq_distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_sq_distances = sq_distances[clusters, range(len(documents))]
    assert distances == pytest.approx(assigned_sq_distances, abs=1e-6)
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=0) + 1e-8) >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_cluster_count_does_not_exceed_distinct_type_sets(spark):
    postings = [("a", "1"), ("a", "2"), ("b", "3"), ("a", "4"), ("b", "4")]
    result_df = scenes.cluster_scenes(
        create_dataframe(spark, "object_type string, document_id string", postings)
    )
    assert_rows(result_df, [("1", 0, 0.0), ("2", 0, 0.0), ("3", 1, 0.0), ("4", 2, 0.0)])


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_suggestions_recover_holdout_types(spark, awkward_dir, tmp_path, tables):
    data_dir = get_sample_data_dir("sf0.01") if tables == "sample" else awkward_dir
    train_types = get_types_by_document(data_dir)
    holdout = {
        document: types.pop()
        for document, types in train_types.items()
        if len(types) >= 3
    }
    type_counts = Counter(
        object_type for types in train_types.values() for object_type in types
    )
    popular_types = sorted(
        type_counts, key=lambda object_type: (-type_counts[object_type], object_type)
    )

    suggested_types = defaultdict(set)
    suggestions_df = learning.missing_type_suggestions(spark, data_dir, str(tmp_path))
    for document, _, object_type in collect_sorted_rows(suggestions_df):
        assert object_type in type_counts and object_type not in train_types[document]
        suggested_types[document].add(object_type)
    suggestion_counts = {
        document: len(types) for document, types in suggested_types.items()
    }
    assert suggestion_counts == dict.fromkeys(train_types, 5)

    model_hit_rate = np.mean(
        [target in suggested_types[document] for document, target in holdout.items()]
    )
    baseline_hit_rate = np.mean(
        [
            target in [p for p in popular_types if p not in train_types[d]][:5]
            for d, target in holdout.items()
        ]
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_rows(
        report_df, [(len(holdout), float(model_hit_rate), float(baseline_hit_rate))]
    )
    assert model_hit_rate > baseline_hit_rate


def test_words_with_shared_contexts_are_related(spark):
    rng = Random(6)
    topics = {
        ("dog", "hound"): "bark leash fur paw",
        ("boat", "ship"): "sail mast port wave",
    }
    topics |= {("x" * n,): f"y{n} z{n}" for n in range(1, 5)}
    notes = [None, "", "?!"] + [
        " the ".join(map(rng.choice, (context.split(), synonyms, context.split())))
        for synonyms, context in [*topics.items()] * 60
    ]
    notes_df = create_dataframe(spark, "body string", [(note,) for note in notes])
    vectors_df = build_word_vectors(notes_df, "body", window=2)
    query_rows = [(1, "DOG, ship", None), (2, "qqq", None), (3, None, None)]
    queries_df = create_dataframe(spark, "word_queries", query_rows)
    assert_rows(
        expand_queries(queries_df, vectors_df, limit=1).drop("similarity"),
        [(1, "dog", 1, "hound"), (1, "ship", 1, "boat")],
    )


def test_related_words_match_cosine_nearest_neighbours_on_sample_notes(spark):
    data_dir = get_sample_data_dir("sf0.01")
    vectors = defaultdict(dict)
    notes_df = read_table(spark, data_dir, "clip_notes")
    for word, context_word, weight in build_word_vectors(notes_df, "body").collect():
        vectors[word][context_word] = weight

    def find_nearest_words(word):
        def cosine_similarity(other):
            return round(
                sum(w * vectors[other].get(n, 0) for n, w in vectors[word].items()), 9
            )

        ranked = sorted(
            (-cosine_similarity(other), other) for other in vectors if other != word
        )[:5]
        return [
            (other, -neg_similarity)
            for neg_similarity, other in ranked
            if neg_similarity
        ]

    sql = "-- uses: query_words\nSELECT DISTINCT query_id, unnest(wanted) FROM query_words"
    expected = [
        (query_id, word, rank, *neighbour)
        for query_id, word in run_duckdb_query(data_dir, expand_dependencies(sql))[1]
        if word in vectors
        for rank, neighbour in enumerate(find_nearest_words(word), 1)
    ]
    assert len(expected) > 100
    assert_rows(learning.related_words(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        learning.detection_correctness_model,
        learning.learned_result_ranking,
        learning.scene_clusters,
        learning.missing_type_suggestions,
        learning.related_words,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), [])
