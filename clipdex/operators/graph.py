"""Iterative graph algorithms: pointer jumping, connected components and personalized PageRank."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from clipdex.operators.joins import Lookup, get_rows_per_salt, get_shuffle_partitions
from clipdex.sources.workspace import checkpoint, save_step

# Truncate the PageRank lineage at this interval to keep planning and recovery fast.
_ITERATIONS_PER_CHECKPOINT = 4

# Number of Arrow batches a task contracts at a time (half a million edges by default).
_BATCHES_PER_CONTRACTION = 50


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve (node, next node) pointers, one per node, to their terminal nodes.

    Returns ``node``, ``target``, ``hops`` and ``has_ended``, which is false if the chain reaches a
    cycle. Pointer jumping doubles the distance covered in each iteration, so a chain of length n
    takes log2(n) iterations.
    """
    is_unresolved = ~F.col("has_ended")

    def materialize(paths: DataFrame) -> Lookup:
        return Lookup(paths, save_step, open_paths=count_if(is_unresolved))

    initial_state = {"hops": lit(1).cast("bigint"), "has_ended": lit(False)}
    paths = materialize(pointers.toDF("node", "target").withColumns(initial_state))
    next_cols = ["target", "next_target", "next_hops", "next_has_ended"]
    while prev_unresolved_count := paths.figures["open_paths"]:
        extended = paths.join_to(
            paths.rows.filter(is_unresolved), ["target"], "left", next_cols
        ).select(
            "node",
            coalesce("next_target", "target"),
            F.col("hops") + zeroifnull("next_hops"),
            coalesce("next_has_ended", lit(True)),
        )
        paths = materialize(paths.rows.filter("has_ended").union(extended))
        # Acyclic chains resolve at least one node per iteration, so no progress means only cycles.
        if paths.figures["open_paths"] == prev_unresolved_count:
            break
    return paths.rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) rows mapping each node to the smallest node in its component.

    ``edges`` is a two-column undirected edge list; roots get no row of their own. In each
    iteration, every node takes its smallest neighbour as parent. Tree edges are redirected to the
    grandparent, and all other edges to the parents of their endpoints, until only star graphs
    remain. Path lengths halve in each iteration (Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components", 2019). Between iterations, each task also contracts the
    edges in its partition.
    """
    while True:
        edges = save_step(_contract_edges(_orient_edges(edges).distinct()))
        parent_lookup = Lookup(
            _assign_parents(edges), save_step, unsettled=count_if(~F.col("is_leaf"))
        )
        parents = parent_lookup.rows.select("high", "parent")
        if not parent_lookup.figures["unsettled"]:
            return parents.toDF("node", "root")
        is_tree_edge = F.col("low") == F.col("parent")
        # Both sides are plain tables, so Spark handles join skew from high-degree nodes itself.
        edges = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .select(
                when(is_tree_edge, F.col("high"))
                .otherwise(F.col("parent"))
                .alias("one"),
                coalesce("low_parent", "low").alias("other"),
            )
        )


def personalized_pagerank(
    postings: DataFrame, seed_type: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute personalized PageRank for documents on the bipartite graph of distinct postings.

    The seed type starts with mass 1. In each iteration, every node distributes a ``damping``
    fraction of its mass evenly to its neighbours, and the rest teleports to the seed. Returns the
    documents reached, with their ``score`` and whether they contain the seed type (``holds_type``).

    Mass alternates between types and documents, so only the half that ends on documents is
    tracked. Edges are partitioned once per direction; each iteration shuffles only the masses.
    """
    edges = _with_degrees(checkpoint(postings))
    node_cols = ("object_type", "document_id")
    edges_by_source = {
        source: _prepare_directed_edges(edges, source, target)
        for source, target in (node_cols, node_cols[::-1])
    }
    seed = checkpoint(
        edges.filter(F.col("object_type") == seed_type)
        .select(
            F.col("object_type").alias("node"),
            F.col("object_type_degree").alias("degree"),
        )
        .distinct()
    )
    try:
        masses = seed.withColumn("mass", lit(1.0 if iterations % 2 else 1 - damping))
        for iteration in range(2, iterations, 2):
            doc_masses = _sum_masses(
                _propagate_mass(masses, edges_by_source["object_type"], damping)
            )
            type_contribs = _propagate_mass(
                doc_masses, edges_by_source["document_id"], damping
            )
            masses = _sum_masses(
                type_contribs.union(seed.withColumn("mass", lit(1 - damping)))
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                masses = checkpoint(masses)
        contribs = _propagate_mass(
            masses, edges_by_source["object_type"], damping, "source"
        )
        return checkpoint(
            contribs.groupBy(F.col("node").alias("document_id")).agg(
                F.sum("mass").alias("score"),
                bool_or(F.col("source") == seed_type).alias("holds_type"),
            )
        )
    finally:
        for cached_edges in edges_by_source.values():
            cached_edges.unpersist()


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints as ``high`` and ``low``, and drop self-loops."""
    node_cols = edges.columns
    ordered = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    return ordered.filter(F.col("high") != F.col("low"))


def _assign_parents(edges: DataFrame) -> DataFrame:
    """Assign each ``high`` node a ``parent``; ``is_leaf`` is true if it has no other neighbour."""
    return (
        edges.union(edges.select("low", lit(None)))
        .groupBy("high")
        .agg(F.min("low").alias("parent"), (count("*") == 1).alias("is_leaf"))
        .filter(F.col("parent").isNotNull())
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract bounded chunks of each partition into star graphs, preserving connectivity."""

    # Nested functions are serialized with the task, so executors do not need this module.
    def find_roots(endpoints: np.ndarray, node_count: int) -> np.ndarray:
        roots = np.arange(node_count)
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        return roots

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
            endpoints = pa.chunked_array(
                [batch[col] for col in ("high", "low") for batch in chunk]
            )
            nodes = endpoints.unique().sort()
            endpoint_indices = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            roots = find_roots(endpoint_indices, len(nodes))
            leaves = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"high": nodes.take(leaves), "low": nodes.take(roots[leaves])}
            )

    return edges.mapInArrow(contract_partition, ", ".join(map(" ".join, edges.dtypes)))


def _with_degrees(postings: DataFrame) -> DataFrame:
    edges = postings
    for node_col in postings.columns:
        degrees = postings.groupBy(node_col).agg(count("*").alias(f"{node_col}_degree"))
        edges = Lookup(degrees).join_to(edges, [node_col], keyed_like=postings)
    return checkpoint(edges)


def _prepare_directed_edges(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Partition directed edges by source and cache them, salting high-degree sources."""
    spark = edges.sparkSession
    num_salts = ceil(F.col(f"{source}_degree") / get_rows_per_salt(spark))
    # Spark does not coalesce cached partitions, and every iteration runs one task per partition.
    num_partitions = (
        spark.sparkContext.defaultParallelism
        + edges.count() // get_rows_per_salt(spark)
    )
    return (
        edges.select(
            F.col(source).alias("source"),
            pmod(xxhash64(target), num_salts).alias("salt"),
            F.col(target).alias("node"),
            F.col(f"{target}_degree").alias("degree"),
        )
        .repartition(
            min(num_partitions, get_shuffle_partitions(spark)), "source", "salt"
        )
        .persist()
    )


def _propagate_mass(
    masses: DataFrame, edges: DataFrame, damping: float, *extra_cols: str
) -> DataFrame:
    """Return one (``node``, ``degree``, ``mass``) contribution per edge whose source has mass."""
    num_salts = ceil(F.col("degree") / get_rows_per_salt(masses.sparkSession))
    contribs = masses.select(
        F.col("node").alias("source"),
        explode(sequence(lit(0), num_salts - 1)).alias("salt"),
        (F.col("mass") * damping / F.col("degree")).alias("mass"),
    )
    return edges.join(contribs.hint("shuffle_hash"), ["source", "salt"]).select(
        "node", "degree", "mass", *extra_cols
    )


def _sum_masses(contribs: DataFrame) -> DataFrame:
    return contribs.groupBy("node", "degree").agg(F.sum("mass").alias("mass"))
