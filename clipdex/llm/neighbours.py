"""Exact nearest neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are packed into blocks and quantised to int8 once. For each pair of blocks,
products of the int8 codes approximate every inner product within a known error bound. Only pairs
whose upper bound reaches the query's current k-th best score are rescored in double precision.
Top-k heaps merge the results, first across the tiles of a block pair and then across blocks. The
bounds always hold, so no true neighbour is missed.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

_TILE_QUERIES = 256
_TILE_CANDIDATES = 4096
_RESCORE_BATCH_VALUES = 2**21
_LISTS_PER_BATCH = 4096
_MAX_INT8_CODE = 127
# Relative tolerance added to the error bound, well above double-precision rounding error.
_ROUNDING_TOLERANCE = 1e-9

_TOP_K_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"
_TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)

# Min-heap of (score, -id) pairs, so the worst neighbour is at the root.
Heap = list[tuple[float, int]]


class QuantisedBlock(NamedTuple):
    """Vectors and their int8 codes: ``vector = scale * code + error``, with a known error norm."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int, *, block_values: int = 2**21
) -> DataFrame:
    """Return the ``count`` candidates with the largest inner product for each query.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    1-based ``rank``, ``vec_id`` and the double-precision ``score``. Ties go to the smaller id.

    A query never matches its own id or a vector of a different dimension. Rows with a null id are
    skipped, as are vectors that are null, empty, zero, or contain a null or non-finite component.
    Duplicate candidates are listed once per row; queries that share an id are deduplicated to the
    vector that sorts first. If either input is empty, so is the result.

    A block holds about ``block_values`` components, which bounds memory per task. Each block is
    replicated once per block on the other side of the join.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    query_blocks, grid_rows = _partition_into_blocks(
        unique_queries, block_values, at_least=1
    )
    candidate_blocks, grid_cols = _partition_into_blocks(
        _filter_valid_vectors(candidates),
        block_values,
        math.ceil(parallelism / grid_rows),
    )

    def explode_block_ids(num_blocks: int):
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    join_keys = ["length", "row", "column"]
    left = query_blocks.select(
        "length", "number", explode_block_ids(grid_cols), "block"
    ).toDF(*join_keys, "queries")
    right = candidate_blocks.select(
        "length", explode_block_ids(grid_rows), "number", "block"
    ).toDF(*join_keys, "others")
    num_partitions = min(grid_rows * grid_cols, 64 * parallelism)
    top_k = (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .select("queries", "others")
        .mapInArrow(partial(_search_blocks, count=count), _TOP_K_SCHEMA)
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(partial(_merge_top_k, count=count), _TOP_K_SCHEMA)
    )
    return top_k.select("query_id", posexplode(arrays_zip("vec_ids", "scores"))).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.vec_ids").alias("vec_id"),
        col("col.scores").alias("score"),
    )


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedBlock:
    """Quantise vectors to int8 using a per-vector scale."""
    exact = vectors.astype(np.float64)
    scales = np.maximum(
        np.abs(exact).max(axis=1) / _MAX_INT8_CODE, np.finfo(np.float64).tiny
    )
    scaled = exact / scales[:, None]
    codes = np.rint(scaled)
    norms, errors = (
        scales * np.linalg.norm(array, axis=1) for array in (scaled, scaled - codes)
    )
    return QuantisedBlock(ids, vectors, codes.astype(np.int8), scales, norms, errors)


def inner_product_bounds(
    queries: QuantisedBlock, candidates: QuantisedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return Cauchy-Schwarz lower and upper bounds on all inner products in a tile."""
    # BLAS has no integer matrix multiplication, but floats represent these integer sums exactly.
    fits_float32 = queries.codes.shape[1] * _MAX_INT8_CODE**2 <= 2**24
    dtype = np.float32 if fits_float32 else np.float64
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * np.outer(queries.scales, candidates.scales)
    margins = np.outer(
        queries.errors + _ROUNDING_TOLERANCE * queries.norms, candidates.norms
    )
    margins += np.outer(queries.norms + queries.errors, candidates.errors)
    return estimates - margins, estimates + margins


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    dtype = (
        "array<float>"
        if ("embedding", "array<float>") in vectors.dtypes
        else "array<double>"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        vectors.select(col("vec_id").cast("bigint"), col("embedding").cast(dtype))
        .toDF("id", "vector")
        .filter(
            col("id").isNotNull()
            & is_finite
            & exists("vector", lambda value: value != 0)
        )
    )


def _partition_into_blocks(
    vectors: DataFrame, block_values: int, at_least: int
) -> tuple[DataFrame, int]:
    """Hash-partition vectors, returning one row per packed block and the number of block ids."""
    total_values = vectors.agg(F.sum(F.size("vector"))).first()[0] or 0
    num_blocks = max(at_least, math.ceil(total_values / block_values))
    # Salt with the partition id to spread duplicate rows. Unlike a random salt, it is retry-safe.
    block_id = pmod(xxhash64("id", spark_partition_id()), lit(num_blocks)).cast("int")
    keyed = vectors.withColumns({"length": F.size("vector"), "number": block_id})
    packed = keyed.groupBy("length", "number").applyInArrow(
        _pack_block, "length int, number int, block binary"
    )
    return packed, num_blocks


def _pack_block(rows: pa.Table) -> pa.Table:
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    buffer = io.BytesIO()
    np.savez(buffer, **quantise(rows["id"].to_numpy(), vectors)._asdict())
    key = rows.select(["length", "number"]).slice(0, 1)
    return key.append_column("block", [[buffer.getvalue()]])


def _search_blocks(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(*batch.columns):
            queries, candidates = (
                QuantisedBlock(**np.load(io.BytesIO(block.as_py()))) for block in pair
            )
            for query_tile in _iter_tiles(queries, _TILE_QUERIES):
                heaps: list[Heap] = [[] for _ in query_tile.ids]
                for candidate_tile in _iter_tiles(candidates, _TILE_CANDIDATES):
                    _search_tile(query_tile, candidate_tile, heaps, count)
                yield _heaps_to_batch(list(zip(query_tile.ids.tolist(), heaps)))


def _iter_tiles(block: QuantisedBlock, size: int) -> Iterator[QuantisedBlock]:
    for start in range(0, len(block.ids), size):
        yield QuantisedBlock(*(array[start : start + size] for array in block))


def _search_tile(
    queries: QuantisedBlock, candidates: QuantisedBlock, heaps: list[Heap], count: int
) -> None:
    """Update each query's heap with the tile's candidates that could be in its top k."""
    lower, upper = inner_product_bounds(queries, candidates)
    is_self_match = queries.ids[:, None] == candidates.ids
    lower[is_self_match | ~np.isfinite(lower)] = -np.inf
    thresholds = np.array(
        [heap[0][0] if len(heap) == count else -np.inf for heap in heaps]
    )
    if len(candidates.ids) >= count:
        thresholds = np.maximum(
            thresholds, np.partition(lower, -count, axis=1)[:, -count]
        )
    rows, columns = np.nonzero(~((upper < thresholds[:, None]) | is_self_match))
    scores = _exact_inner_products(queries.vectors, candidates.vectors, rows, columns)
    ids = candidates.ids[columns]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_k = np.lexsort((ids, -scores, rows))[ranks < count]
    for row, score, vec_id in zip(
        rows[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
    ):
        _push_top_k(heaps[row], score, vec_id, count)


def _exact_inner_products(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing left to right so equal vectors always get the same score."""
    scores = np.empty(len(rows))
    batch_size = max(1, _RESCORE_BATCH_VALUES // queries.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        terms = queries[rows[batch]].astype(np.float64) * candidates[columns[batch]]
        scores[batch] = np.cumsum(terms, axis=1)[:, -1]
    return scores


def _push_top_k(heap: Heap, score: float, vec_id: int, count: int) -> None:
    push = heapq.heappush if len(heap) < count else heapq.heappushpop
    push(heap, (score, -vec_id))


def _merge_top_k(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Merge each query's consecutive partial top-k lists, building one heap at a time."""

    def merge_results(results: Iterable[dict]) -> Heap:
        heap: Heap = []
        for result in results:
            for score, vec_id in zip(result["scores"], result["vec_ids"]):
                _push_top_k(heap, score, vec_id, count)
        return heap

    rows = (row for batch in batches for row in batch.to_pylist())
    heaps = (
        (query_id, merge_results(results))
        for query_id, results in groupby(rows, itemgetter("query_id"))
    )
    while chunk := list(islice(heaps, _LISTS_PER_BATCH)):
        yield _heaps_to_batch(chunk)


def _heaps_to_batch(heaps: list[tuple[int, Heap]]) -> pa.RecordBatch:
    ranked = [sorted(heap, reverse=True) for _, heap in heaps]
    ids = [[-negated_id for _, negated_id in top_k] for top_k in ranked]
    scores = [[score for score, _ in top_k] for top_k in ranked]
    return pa.record_batch(
        [[query_id for query_id, _ in heaps], ids, scores], schema=_TOP_K_ARROW_SCHEMA
    )
