"""Tests for the set-overlap join and graph algorithms against brute-force reference results."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from clipdex.operators.graph import (
    connected_components,
    resolve_chains,
    personalized_pagerank,
)
from clipdex.operators.overlap import find_overlapping_sets
from tests.support import LARGE_DATA_CONF, assert_rows, create_dataframe, settings

EDGES_SCHEMA = "one int, other int"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "seeks"),
    [(3, 0.0, [[0]]), (2, 0.1, [[0]]), (1, 0.5, [[0, 1], [0, 2], []])],
)
def test_overlap_join_is_exact_when_frequent_elements_are_deferred(
    spark, min_shared, min_jaccard, seeks
):
    kinds = [n % len(seeks) for n in range(90)]
    rng = Random(4)
    weights = [1 / (rank + 1) for rank in range(60)]
    sets = [
        set(rng.choices(range(60), weights, k=rng.randint(1, 25))) for _ in range(90)
    ]
    expected = []
    for a, b in combinations(range(90), 2):
        overlap = len(sets[a] & sets[b])
        jaccard = overlap / len(sets[a] | sets[b])
        if overlap >= min_shared and jaccard >= min_jaccard:
            eligible_pairs = [
                (x, y) for x, y in ((a, b), (b, a)) if kinds[y] in seeks[kinds[x]]
            ]
            expected += [
                (x, len(sets[x]), y, len(sets[y]), overlap, jaccard)
                for x, y in eligible_pairs[:1]
            ]

    rows = [
        (n, e, len(s), kinds[n], seeks[kinds[n]]) for n, s in enumerate(sets) for e in s
    ]
    members_df = create_dataframe(
        spark, "set int, element int, size int, kind int, seeks array<int>", rows
    )
    assert expected
    assert_rows(find_overlapping_sets(members_df, min_shared, min_jaccard), expected)


def test_long_chains_resolve_and_paths_into_cycles_do_not(spark):
    chain = [(node, node + 1) for node in range(40)]
    cycles = [(100, 101), (101, 102), (102, 100), (99, 100), (200, 201), (201, 200)]
    resolved_df = resolve_chains(create_dataframe(spark, EDGES_SCHEMA, chain + cycles))
    assert_rows(
        resolved_df.filter("has_ended"),
        [(node, 40, 40 - node, True) for node in range(40)],
    )
    assert resolved_df.filter("NOT has_ended").count() == len(cycles)


def test_connected_components_of_random_path_and_star_graphs(spark, as_if_large):
    path = Random(5).sample(range(30), 30)
    star = [(150, leaf) for leaf in range(100, 150)]
    roots_df = connected_components(
        create_dataframe(spark, EDGES_SCHEMA, [*pairwise(path), *star, (7, 7), *star])
    )
    assert_rows(
        roots_df, [(n, 0) for n in range(1, 30)] + [(n, 100) for n in range(101, 151)]
    )


@pytest.mark.parametrize("layout", [{}, LARGE_DATA_CONF, {ARROW_BATCH_SIZE_KEY: "1"}])
def test_sparse_graph_components_are_independent_of_partitioning_and_batch_size(
    spark, layout
):
    rng = Random(7)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    roots = list(range(400))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    expected = [(node, root) for node, root in enumerate(roots) if node != root]
    with settings(spark, layout):
        assert_rows(
            connected_components(create_dataframe(spark, EDGES_SCHEMA, edges)), expected
        )


def test_root_of_string_nodes_is_smallest_by_code_point(spark):
    bmp_char = "\N{FULLWIDTH TILDE}"
    astral_char = "\N{BICYCLE}"
    edges = [
        ("é", "z"),
        ("z", "a"),
        ("a", "Z"),
        (astral_char, bmp_char),
        ("alone", None),
    ]
    roots_df = connected_components(
        create_dataframe(spark, "one string, other string", edges)
    )
    assert_rows(roots_df, [("é", "Z"), ("z", "Z"), ("a", "Z"), (astral_char, bmp_char)])


@pytest.mark.parametrize("moves", [1, 2, 5])
def test_personalized_pagerank_matches_power_iteration(spark, as_if_large, moves):
    # 'b' is both an object type and a document ID; these are distinct nodes.
    edges = [("a", document_id) for document_id in "uvwxyb"] + [
        ("b", "x"),
        ("b", "z"),
        ("c", "q"),
    ]
    nodes = sorted(
        {("type", object_type) for object_type, _ in edges}
        | {("document", d) for _, d in edges}
    )
    adjacency = np.zeros((len(nodes), len(nodes)))
    for object_type, document_id in edges:
        adjacency[
            nodes.index(("type", object_type)), nodes.index(("document", document_id))
        ] = 1
    adjacency += adjacency.T.copy()
    personalization = np.array([node == ("type", "a") for node in nodes], float)
    scores = personalization
    for _ in range(moves):
        scores = (
            0.85 * adjacency @ (scores / adjacency.sum(axis=0)) + 0.15 * personalization
        )

    expected = [
        (name, float(score), ("a", name) in edges)
        for (node_type, name), score in zip(nodes, scores)
        if node_type == "document" and score > 0
    ]
    postings_df = create_dataframe(
        spark, "object_type string, document_id string", edges
    )
    assert_rows(personalized_pagerank(postings_df, "a", moves), expected)
