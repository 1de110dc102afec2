"""Tests for nearest-neighbour search (vs. brute force) and the bounds used to prune pairs."""

import math

import numpy as np
import pytest

from clipdex.llm.neighbours import (
    find_nearest_neighbours,
    inner_product_bounds,
    quantise,
)
from tests.llm.support import TABLE_SCHEMAS, with_clashing_columns
from tests.support import assert_rows, create_dataframe


def make_embeddings_df(spark, rows):
    return create_dataframe(spark, TABLE_SCHEMAS["embeddings"], rows)


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_inner_product_bounds_hold_across_magnitudes(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_cauchy((120, dimensions)) * 10.0 ** rng.integers(
        -20, 20, (120, 1)
    )
    block = quantise(np.arange(120), vectors)
    lower, upper = inner_product_bounds(block, block)
    assert block.codes.dtype == np.int8
    assert ((lower <= vectors @ vectors.T) & (vectors @ vectors.T <= upper)).all()


def test_bounds_prune_nearly_all_pairs():
    block = quantise(np.arange(1000), np.random.default_rng(0).normal(size=(1000, 64)))
    lower, upper = inner_product_bounds(block, block)
    assert (upper >= np.sort(lower)[:, [-20]]).mean() < 0.05


@pytest.mark.parametrize("block_values", [100, 2**21])
def test_full_recall_with_duplicates_near_duplicates_and_varying_norms(
    spark, block_values
):
    rng = np.random.default_rng(1)
    num_vectors = 300 if block_values == 100 else 40_000
    vectors = (
        rng.normal(size=(num_vectors, 8)) * rng.lognormal(size=(num_vectors, 1))
    ).astype("float32")
    vectors[::3] = 9 * vectors[0]
    vectors[1::7] = vectors[0] + rng.normal(scale=1e-4, size=vectors[1::7].shape)
    query_ids = range(0, num_vectors, num_vectors // 29)
    expected = []
    for query_id in query_ids:
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, int(v), float(scores[v]))
            for rank, v in enumerate(ranked_ids[:5], 1)
        ]

    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = make_embeddings_df(
        spark, [(query_id, vectors[query_id].tolist()) for query_id in query_ids]
    )
    neighbours_df = find_nearest_neighbours(
        queries_df, embeddings_df, 5, block_values=block_values
    )
    assert sorted(neighbours_df.collect()) == expected


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [-2.0, 1.0]),
        (11, [-2.0, 1.0]),
        (12, [1.0, 1.0, 1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])]
    )
    embeddings_df = with_clashing_columns(embeddings_df)
    expected = [(10, 1, 11, -2.0), (10, 2, 11, -2.0), (11, 1, 10, -2.0)]
    assert_rows(find_nearest_neighbours(embeddings_df, embeddings_df, 20), expected)
