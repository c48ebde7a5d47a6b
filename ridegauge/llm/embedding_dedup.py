"""Near-duplicate detection for embeddings using an exact metric range join.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance. Pivots partition the vectors
of each label into cells: a vector's *home* cell is that of its nearest pivot, and it is *replicated* to every
lower-numbered cell where the triangle inequality cannot rule out a neighbour. Each cell then compares its home
vectors with each other and with its replicas, which finds every similar pair exactly once. See Das Sarma, He and
Chaudhuri, "ClusterJoin" (2014).

Identical vectors are deduplicated before the join, and cells that are too large for one task are split into tiles.
Each tile emits only neighbour counts and a spanning forest, so the pairs of a dense cluster are never materialized.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from ridegauge.llm.arrays import to_padded_matrix, sizes_to_offsets
from ridegauge.llm.components import union_sets, with_component_minimum
from ridegauge.llm.corpus import (
    all_finite,
    repartition_without_coalescing,
    materialize_and_release,
)
from ridegauge.operators.joins import lookup_join

CONTENT_KEY = ["hash", "second_hash"]
TILE_KEY = ["label", "cell", "low_block", "high_block"]
TILE_RESULT_SCHEMA = "node long, root long, links long"

# Limit on the total number of vector components across all pivots, which are sent to every task.
MAX_PIVOT_COMPONENTS = 1 << 22
PAIRS_PER_BATCH = 1 << 20
# Exceeds the floating-point rounding error of a near-zero distance.
DISTANCE_TOLERANCE = 1e-6


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    cell_rows: int = 1024,
    block_components: int = 1 << 18,
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if they have the same ``label`` and their ``embedding`` cosine similarity is at least
    ``min_cosine``. ``component_id`` is the smallest id in the connected component, and ``kept`` marks its
    representative. About one pivot is sampled per ``cell_rows`` vectors, and each task holds two blocks of
    ``block_components`` values; neither setting affects the result.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows with null or duplicate ids are matched on their own vectors,
    so duplicate rows link to each other. A row with a null id is never kept.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = (
        col("label").isNotNull() & all_finite(vector) & exists(vector, lambda x: x != 0)
    )
    hashed_df = embeddings.select(
        "vec_id", "label", vector.alias("vector"), is_valid.alias("usable")
    ).withColumns(
        {
            "hash": xxhash64("label", "vector"),
            "second_hash": xxhash64("vector", "label", "usable"),
        }
    )
    points = (
        hashed_df.filter("usable")
        .groupBy(*CONTENT_KEY, "label", "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("value"))
    )
    points = materialize_and_release(
        points.withColumn("node", monotonically_increasing_id()), "distinct-vectors"
    )
    matches = materialize_and_release(
        _range_join(points, min_cosine, cell_rows, block_components), "close-vectors"
    )

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = points.join(link_counts, "node", "left").selectExpr(
        "node", "value", *CONTENT_KEY, "coalesce(links, 0) + copies - 1 AS n_links"
    )
    linked_nodes = with_component_minimum(
        nodes.filter("n_links > 0"),
        matches.select("node", "root").filter("node != root"),
    )
    component_id = coalesce("minimum", "vec_id").cast("long")
    return lookup_join(hashed_df, linked_nodes, CONTENT_KEY, ["vec_id"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _range_join(
    points: DataFrame, min_cosine: float, cell_rows: int, block_components: int
) -> DataFrame:
    """Return each node's neighbour count and local component root for every tile in which it has neighbours."""
    num_points, dim = points.agg(
        count("*"), coalesce(F.max(array_size("vector")), lit(1))
    ).first()
    sample_modulus = max(cell_rows, math.ceil(num_points * dim / MAX_PIVOT_COMPONENTS))
    sampled_df = (
        points.filter(col("hash") % sample_modulus == 0)
        .orderBy(*CONTENT_KEY)
        .limit(MAX_PIVOT_COMPONENTS // dim)
    )
    pivots = sampled_df.select(xxhash64("label").alias("label"), "vector").toArrow()
    pivot_labels = pivots["label"].to_numpy()
    pivot_vectors = _normalize_vectors(pivots["vector"], dim)
    radius = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + DISTANCE_TOLERANCE

    @arrow_udf("array<int>")
    def assign_cells_udf(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        return _assign_cells(
            labels.to_numpy(),
            _normalize_vectors(vectors, dim),
            pivot_labels,
            pivot_vectors,
            radius,
        )

    assigned_df = points.select(
        "node",
        "copies",
        "label",
        "vector",
        assign_cells_udf(xxhash64("label"), "vector").alias("cells"),
    )
    cell_members = materialize_and_release(assigned_df, "cells").selectExpr(
        "* EXCEPT (cells)", "posexplode(cells) AS (visit, cell)"
    )
    block_counts = cell_members.groupBy("label", "cell").agg(
        ceil(count("*") * dim / block_components).alias("blocks")
    )
    tiled_df = (
        lookup_join(cell_members, block_counts, ["label", "cell"], ["node"])
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (blocks, partner)",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
    )
    return (
        repartition_without_coalescing(tiled_df, *TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: _join_tile(tile, dim, min_cosine), TILE_RESULT_SCHEMA
        )
    )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring. Cosines are unchanged."""
    matrix = to_padded_matrix(vectors, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = _rescale_vectors(vectors, dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _assign_cells(
    labels: np.ndarray,
    vectors: np.ndarray,
    pivot_labels: np.ndarray,
    pivot_vectors: np.ndarray,
    radius: float,
) -> pa.Array:
    """Return each vector's home cell followed by the cells it is replicated to. A label without pivots has one cell."""
    home_cells = np.zeros(len(labels), np.int64)
    row_indices = [np.arange(len(labels))]
    cell_ids = [home_cells]
    for label in np.intersect1d(labels, pivot_labels):
        label_rows = np.flatnonzero(labels == label)
        pivots = pivot_vectors[pivot_labels == label]
        for rows in np.array_split(
            label_rows, math.ceil(len(label_rows) * len(pivots) / PAIRS_PER_BATCH)
        ):
            distances = _pairwise_distances(vectors[rows], pivots)
            home_cells[rows] = nearest_pivot = distances.argmin(axis=1)
            home_distance = distances.min(axis=1, keepdims=True)
            # Triangle inequality: a neighbour is within home_distance + radius of its own pivot, so that pivot is
            # within home_distance + 2 * radius of this vector.
            is_candidate = (distances <= home_distance + 2 * radius) & (
                np.arange(len(pivots)) < nearest_pivot[:, None]
            )
            # The neighbour must also lie across the hyperplane bisecting the two pivots, which prunes more cells.
            is_candidate &= distances**2 - home_distance**2 <= 2 * radius * (
                _pairwise_distances(pivots[nearest_pivot], pivots) + DISTANCE_TOLERANCE
            )
            replica_indices, replica_cells = np.nonzero(is_candidate)
            row_indices.append(rows[replica_indices])
            cell_ids.append(replica_cells)
    row_indices = np.concatenate(row_indices)
    cell_ids = np.concatenate(cell_ids).astype(np.int32)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(row_indices)),
        cell_ids[np.argsort(row_indices, kind="stable")],
    )


def _join_tile(tile: pa.Table, dim: int, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("visit")
    nodes, copies, blocks, replica_numbers = (
        tile[name].to_numpy() for name in ("node", "copies", "block", "visit")
    )
    vectors = _rescale_vectors(tile["vector"], dim)
    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))

    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    for left_block, right_block in {(low_block, high_block), (high_block, low_block)}:
        home_rows = np.flatnonzero((blocks == left_block) & (replica_numbers == 0))
        candidates = np.flatnonzero(blocks == right_block)
        candidate_vectors = vectors[candidates]
        batch_size = max(1, PAIRS_PER_BATCH // max(1, len(candidates)))
        for start in range(0, len(home_rows), batch_size):
            # Home rows sort before replicas, so every pair owned by this tile is a home row and a later row.
            rows = home_rows[start : start + batch_size]
            tail = slice(np.searchsorted(candidates, rows[0]), None)
            cosines = (
                vectors[rows]
                @ candidate_vectors[tail].T
                / np.outer(norms[rows], norms[candidates[tail]])
            )
            left, right = np.nonzero(
                (cosines >= min_cosine) & (rows[:, None] < candidates[tail])
            )
            left, right = rows[left], candidates[tail][right]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_sets(roots, left, right)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )
