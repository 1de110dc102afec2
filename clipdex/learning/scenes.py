"""Scene clustering: k-means over documents, represented as unit vectors of their object types.

MLlib's k-means broadcasts dense centroids, and here a centroid has one dimension per type in an
unbounded vocabulary. Centroids are therefore stored as a table with one row per type, and each
Lloyd iteration is two joins and two aggregations. Documents with the same type set are collapsed
into one weighted point, and only a few statistics per cluster are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    get,
    lit,
    nullif,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from clipdex.operators.joins import Lookup
from clipdex.operators.overlap import set_fingerprint
from clipdex.sources.workspace import checkpoint, save_step

# Round distances before comparing them so that floating-point summation order cannot break a tie.
_DECIMALS = 9

# A point is a distinct type set, represented by its minimum document ID.
_POINT_COLUMNS = ("type_set", "weight", "copies", "document_id")
_RESULT_COLUMNS = ("document_id", "scene", "squared_distance")


def cluster_scenes(
    postings: DataFrame, num_scenes: int = 10, tolerance: float = 0.02
) -> DataFrame:
    """Return each document's cluster (``scene``) and ``squared_distance`` to its centroid.

    Clusters are seeded with the most frequent type sets, so the result is deterministic. Iteration
    stops when at most a ``tolerance`` fraction of documents are closer to another cluster's centroid.
    """
    postings = checkpoint(postings)
    documents = checkpoint(
        postings.groupBy("document_id").agg(
            (1 / sqrt(count("*"))).alias("weight"),
            set_fingerprint("object_type").alias("type_set"),
        )
    )
    points = Lookup(
        documents.groupBy("type_set", "weight").agg(
            count("*").alias("copies"), F.min("document_id").alias("document_id")
        )
    )
    seeds = [
        row.type_set
        for row in points.rows.sort(desc("copies"), "document_id").take(num_scenes)
    ]
    seed_index = array_position(lit(seeds).cast("array<string>"), col("type_set")) - 1
    scene = nullif(seed_index, lit(-1)).cast("int")
    if not seeds:
        return documents.select("document_id", scene, lit(0.0)).toDF(*_RESULT_COLUMNS)

    stat_exprs = {
        str(scene_id): _cluster_stats(scene_id) for scene_id in range(len(seeds))
    }
    while True:
        assignments = _compute_centroid_distances(postings, points, scene, len(seeds))
        points = Lookup(assignments, save_step, documents=F.sum("copies"), **stat_exprs)
        stats, num_docs = [points.figures[name] for name in stat_exprs], points.figures[
            "documents"
        ]
        all_assigned = sum(stat.members for stat in stats) == num_docs
        if all_assigned and sum(stat.leaving for stat in stats) <= tolerance * num_docs:
            type_set_scenes = points.rows.drop("document_id")
            return documents.join(type_set_scenes, "type_set").select(*_RESULT_COLUMNS)
        # Prevent empty clusters by pinning one type set in any cluster that would lose all members.
        pinned_sets = [stat.keeper for stat in stats if stat.leaving == stat.members]
        scene = when(col("type_set").isin(pinned_sets), col("scene")).otherwise(
            col("nearest")
        )


def _cluster_stats(scene_id: int) -> Column:
    is_member = col("scene") == scene_id
    needs_reassignment = is_member & (col("nearest") != scene_id)
    return struct(
        F.sum(when(is_member, col("copies"))).alias("members"),
        F.sum(when(needs_reassignment, col("copies")).otherwise(0)).alias("leaving"),
        F.max(when(is_member, col("type_set"))).alias("keeper"),
    )


def _compute_centroid_distances(
    postings: DataFrame, points: Lookup, new_scene: Column, k: int
) -> DataFrame:
    """Return each point's new ``scene``, ``squared_distance`` to its centroid and ``nearest`` scene."""
    scene_cols = [f"scene_{scene_id}" for scene_id in range(k)]
    scene, weight = col("scene"), col("weight")
    members = points.join_to(postings, ["document_id"]).withColumn("scene", new_scene)

    def weighted_sum(scene_id: int, value: Column) -> Column:
        return F.sum(when(scene == scene_id, col("copies") * value).otherwise(0.0))

    # A document's squared weights sum to 1, so the same aggregation also gives the cluster sizes.
    cluster_sums = Lookup(
        members.filter(scene.isNotNull())
        .groupBy("object_type")
        .agg(
            *(
                weighted_sum(scene_id, weight).alias(name)
                for scene_id, name in enumerate(scene_cols)
            ),
            array(
                *(weighted_sum(scene_id, weight**2) for scene_id in range(k))
            ).alias("documents"),
        ),
        save_step,
        sizes=array(
            *(F.round(F.sum(col("documents")[scene_id])) for scene_id in range(k))
        ),
        squared_lengths=array(*(F.sum(col(name) ** 2) for name in scene_cols)),
    )
    sizes = cluster_sums.figures["sizes"]
    squared_norms = cluster_sums.figures["squared_lengths"]

    # For a unit vector x and mean = sum / n: |x - mean|^2 = 1 - 2 x.sum / n + |sum|^2 / n^2.
    offsets = lit(
        [1 + sq_norm / size**2 for sq_norm, size in zip(squared_norms, sizes)]
    )
    slopes = lit([2 / size for size in sizes])
    distances = transform(
        array(*(zeroifnull(name) for name in scene_cols)),
        lambda overlap, i: F.abs(
            F.round(offsets[i] - slopes[i] * weight * overlap, _DECIMALS)
        ),
    )
    current_dist = get("distances", scene)
    min_dist = array_min("distances")
    nearest = when(current_dist == min_dist, scene).otherwise(
        array_position("distances", min_dist) - 1
    )
    return (
        cluster_sums.join_to(members, ["object_type"], "left", keyed_like=postings)
        .groupBy(*_POINT_COLUMNS, "scene")
        .agg(*(F.sum(name).alias(name) for name in scene_cols))
        .withColumn("distances", distances)
        .withColumns({"squared_distance": current_dist, "nearest": nearest.cast("int")})
        .drop("distances", *scene_cols)
    )
