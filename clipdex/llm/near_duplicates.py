"""Near-duplicate document detection using LSH on min-max hash signatures.

Documents that share an LSH bucket are candidates, and are linked only after verification against
their full shingle sets. The result is the same as verifying every pair in every bucket, but the
pairs are never materialised:

1. Documents with identical sets are deduplicated into one node.
2. Each node is compared with the first node of each of its buckets. This connects most of a
   near-duplicate group, however large, at a cost linear in its size.
3. Buckets that still span several components are resolved exactly. Nodes with too many unique
   shingles to match anything are pruned, which removes large groups that share only boilerplate.
   The rest are compared in tiles of bounded size, and each tile emits only a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from clipdex.llm.batches import split_by_text_bytes, from_list_array, to_list_array
from clipdex.llm.min_max_hash import MinMaxHash
from clipdex.llm.rows import split_by_bloom_filter, row_struct
from clipdex.operators.graph import connected_components
from clipdex.sources.tables import overwrite_table
from clipdex.sources.workspace import new_temp_path, passing_scratch, save_step

_HASH_BATCH_BYTES = 2**20
_LINKS_PER_BATCH = 10_000
# Fixed overhead added to each node's shingle count, which also caps the number of nodes per block.
_NODE_LOAD = 500
# Maximum ratio of block load to probe load. At this ratio, probe replicas add 3% to the shuffle.
_LOAD_PER_PROBE = 32


def group_near_duplicates(
    docs: DataFrame,
    hashing: MinMaxHash | None = None,
    *,
    min_percent: int = 80,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``min_percent`` or more.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are ignored. Returns one row
    per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether the row has that id). A lower ``min_percent`` needs ``hashing``
    with smaller bands. A tile holds two blocks of about ``block_shingles`` shingles each.

    Rows with a null or blank text, or a null id, are never linked and always kept. Rows that share
    an id are treated as one document, linked through any of its texts. Empty input gives an empty
    result.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    path = new_temp_path(docs.sparkSession, "groups")
    with passing_scratch(docs.sparkSession):
        return overwrite_table(
            _build_duplicate_groups(
                texts, hashing or MinMaxHash(), min_percent, block_shingles
            ),
            path,
        )


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHash | None = None, *, min_percent: int = 80
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as kept, with all their columns.

    Kept rows that share an id are deduplicated to the one whose text sorts last.
    """
    duplicate_ids = save_step(
        group_near_duplicates(docs, hashing, min_percent=min_percent)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    rows = docs.select(col("doc_id").cast("bigint"), row_struct())
    has_id = col("doc_id").isNotNull()
    maybe_duplicates, unique_rows = split_by_bloom_filter(rows, duplicate_ids, "doc_id")
    deduplicated = (
        maybe_duplicates.filter(has_id)
        .groupBy("doc_id")
        .agg(max_by("row", coalesce("row.text", lit(""))).alias("row"))
        .join(duplicate_ids.filter(~col("kept")), "doc_id", "left_anti")
    )
    return (
        unique_rows.union(deduplicated)
        .union(maybe_duplicates.filter(~has_id))
        .select("row.*")
    )


def _build_duplicate_groups(
    texts: DataFrame, hashing: MinMaxHash, min_percent: int, block_shingles: int
) -> DataFrame:
    signatures = save_step(
        texts.mapInArrow(
            partial(_compute_signatures, hashing=hashing),
            "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
        )
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    nodes = save_step(
        signatures.filter(is_eligible)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("node"), first("buckets").alias("buckets"))
    )
    candidates = _find_lsh_candidates(nodes)
    sets = _build_shingle_sets(
        texts.withColumnRenamed("doc_id", "node"), candidates, hashing
    )
    verify = partial(
        _verify_candidates,
        sets=sets,
        min_percent=min_percent,
        block_shingles=block_shingles,
    )

    roots = connected_components(verify(_group_by_first_node(candidates)))
    unresolved = _group_by_largest_component(_with_components(candidates, roots))
    if not unresolved.isEmpty():
        extra_links = save_step(
            verify(_prune_low_overlap_nodes(unresolved, sets, min_percent))
        )
        if not extra_links.isEmpty():
            roots = connected_components(roots.union(extra_links))

    components = save_step(_with_components(nodes, roots).select("digest", "component"))
    component = when(is_eligible, col("component")).otherwise(col("doc_id"))
    return signatures.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _find_lsh_candidates(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with two or more nodes, with each bucket's ``first_node``."""
    members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    shared_buckets = save_step(
        members.groupBy("bucket")
        .agg(F.min("node").alias("first_node"), count("*").alias("size"))
        .filter(col("size") > 1)
        .drop("size")
    )
    return save_step(members.join(shared_buckets.hint("merge"), "bucket"))


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, hashing: MinMaxHash
) -> DataFrame:
    """Materialise ``shingles`` for candidates only, since the sets are larger than their texts."""
    candidate_nodes = save_step(candidates.select("node").distinct())
    prefiltered, _ = split_by_bloom_filter(texts, candidate_nodes, "node")
    return save_step(
        prefiltered.join(candidate_nodes, "node", "left_semi")
        .distinct()
        .mapInArrow(
            partial(_compute_shingles, hashing=hashing),
            "node bigint, shingles array<bigint>",
        )
    )


def _with_components(members: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = members.join(roots, "node", "left")
    return labelled.withColumn("component", coalesce("root", "node")).drop("root")


def _merge_buckets_by_anchor(members: DataFrame, is_probe: Column) -> DataFrame:
    """Merge buckets with the same ``anchor``, so a pair is compared once rather than once per band.

    ``is_probe`` marks the nodes to compare with all other nodes in their anchor group.
    """
    columns = ["anchor", "node", "n_shingles", "component", is_probe.alias("is_probe")]
    return save_step(members.select(*columns).distinct())


def _group_by_first_node(candidates: DataFrame) -> DataFrame:
    members = candidates.withColumns(
        {"anchor": col("first_node"), "component": col("node")}
    )
    return _merge_buckets_by_anchor(members, is_probe=col("node") == col("anchor"))


def _group_by_largest_component(candidates: DataFrame) -> DataFrame:
    """Group buckets that span several components by their largest component.

    Nodes in that component are already connected, so only the other nodes are probes.
    """
    candidates = save_step(candidates)
    largest_component = F.max(struct("count", "component"))["component"]
    anchors = save_step(
        candidates.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("anchor"), count("*").alias("components"))
        .filter(col("components") > 1)
    )
    members = candidates.join(anchors, "bucket")
    return _merge_buckets_by_anchor(members, is_probe=col("component") != col("anchor"))


def _prune_low_overlap_nodes(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Drop nodes that share under ``min_percent`` of their shingles with all others combined."""
    size = col("n_shingles")
    low_overlap_nodes = (
        sets.join(members.select("node").distinct(), "node", "left_semi")
        .withColumn("n_shingles", F.size("shingles"))
        .select("node", "n_shingles", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            F.min(size).alias("n_shingles"),
            count("*").alias("in"),
        )
        .filter(col("in") == 1)
        .groupBy("node", "n_shingles")
        .count()
        .filter(100 * (size - col("count")) < min_percent * size)
    )
    return save_step(
        members.join(low_overlap_nodes, ["node", "n_shingles"], "left_anti")
    )


def _verify_candidates(
    members: DataFrame, sets: DataFrame, min_percent: int, block_shingles: int
) -> DataFrame:
    """Return enough component links to connect each probe to its exact Jaccard matches.

    Within an anchor group, probes and other nodes are hash-partitioned into separate blocks, with
    probe blocks numbered first. A tile pairs a probe block with one other block, so most groups fit
    in a single tile. A small probe set is cheap to replicate, so the other nodes in its group are
    split into small blocks and spread over many tasks.
    """
    is_probe, probe_blocks, other_blocks = map(
        col, ("is_probe", "probe_blocks", "other_blocks")
    )

    def sum_load(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("n_shingles") + _NODE_LOAD)), lit(1))

    other_block_load = least(lit(block_shingles), _LOAD_PER_PROBE * sum_load(is_probe))
    block_counts = members.groupBy("anchor").agg(
        ceil(sum_load(is_probe) / block_shingles).alias("probe_blocks"),
        ceil(sum_load(~is_probe) / other_block_load).alias("other_blocks"),
    )
    block = when(is_probe, pmod(xxhash64("node"), probe_blocks)).otherwise(
        probe_blocks + pmod(xxhash64("node"), other_blocks)
    )
    partner_blocks = probe_blocks + when(is_probe, other_blocks).otherwise(0)
    tile_ids = transform(
        array_remove(sequence(lit(0), partner_blocks - 1), block),
        lambda partner: xxhash64(
            "anchor", least(block, partner), greatest(block, partner)
        ),
    )
    return (
        members.join(save_step(block_counts), "anchor")
        .join(sets, "node")
        .select(explode(tile_ids).alias("tile"), "is_probe", "component", "shingles")
        .repartition("tile")
        .sortWithinPartitions("tile", desc("is_probe"), "component")
        .mapInArrow(
            partial(_find_tile_links, min_percent=min_percent),
            "one bigint, other bigint",
        )
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], hashing: MinMaxHash
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_bytes(batches, _HASH_BATCH_BYTES):
        sets = list(hashing.shingle_sets(batch["text"]))
        signatures = np.stack([hashing.signature(shingles) for shingles in sets])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "buckets": to_list_array(hashing.buckets(signatures)),
            }
        )


def _compute_shingles(
    batches: Iterable[pa.RecordBatch], hashing: MinMaxHash
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_bytes(batches, _HASH_BATCH_BYTES):
        sets = list(hashing.shingle_sets(batch["text"]))
        yield pa.record_batch({"node": batch["node"], "shingles": to_list_array(sets)})


def _find_tile_links(
    batches: Iterable[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            *keys, shingles = batch.columns
            yield from zip(
                *(key.to_pylist() for key in keys), from_list_array(shingles)
            )

    def iter_links() -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_rows(), itemgetter(0)):
            _, is_probe, components, sets = zip(*tile)
            yield from _find_spanning_links(
                sum(is_probe), np.array(components), sets, min_percent
            )

    links = iter_links()
    while chunk := list(islice(links, _LINKS_PER_BATCH)):
        yield pa.record_batch(dict(zip(("one", "other"), np.array(chunk).T)))


def _find_spanning_links(
    num_probes: int,
    components: np.ndarray,
    sets: tuple[np.ndarray, ...],
    min_percent: int,
) -> Iterator[tuple[int, int]]:
    """Compare the first ``num_probes`` sets with all later sets, yielding one link per merge."""
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    in_probe = np.zeros(len(unique_shingles), np.int32)
    for probe in range(num_probes):
        remaining = slice(probe + 1, len(sets))
        if (components[remaining] == components[probe]).all():
            continue
        start, end = offsets[probe : probe + 2]
        in_probe[shingle_ids[start:end]] = 1
        overlap = np.add.reduceat(
            in_probe[shingle_ids[end:]], offsets[remaining] - end, dtype=np.int64
        )
        in_probe[shingle_ids[start:end]] = 0
        is_match = 100 * overlap >= min_percent * (
            sizes[probe] + sizes[remaining] - overlap
        )
        root, *others = sorted({components[probe], *components[remaining][is_match]})
        for other in others:
            components[components == other] = root
            yield root, other
