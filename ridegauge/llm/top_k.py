"""Exact top-k search by inner product, with branch and bound over a columnar layout.

Queries and candidates are each hash-partitioned into blocks of a fixed target size, and each task searches one
pair of blocks. It stores the candidates with one row per dimension and accumulates scores a few dimensions at a
time. By the Cauchy-Schwarz inequality, the remaining dimensions add at most the product of the two vectors'
residual norms, so a pair that cannot reach its query's current k-th score is pruned. Once few pairs remain, they
are compacted so that pruned pairs incur no further cost. See de Vries et al., "Efficient k-NN Search on
Vertically Decomposed Data" (2002).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from ridegauge.llm.arrays import to_padded_matrix, positions_within_runs
from ridegauge.llm.corpus import (
    all_finite,
    repartition_without_coalescing,
    materialize_and_release,
)

HIT_SCHEMA = "query_id long, vec_id long, score long, copies long"

# Below these limits, scores and their differences are exact in a double or a long, respectively.
DOUBLE_EXACT_LIMIT = 2**51
LONG_EXACT_LIMIT = 2**61
MAX_SCORE = 2**63 - 1

DIMENSIONS_PER_STEP = 8
QUERIES_PER_TILE = 32
FIRST_TILE, LARGEST_TILE = 128, 4096
# Approximate cost of scoring a compacted pair, relative to a pair in a dense matrix product.
COMPACTED_COST = 16


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or not finite."""
    return when(
        all_finite(embedding),
        transform(embedding, lambda x: floor(x.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_components: int = 1 << 21,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs have a ``vec_id`` and an integer ``vector``. The output has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``; ties are broken by the lower id. ``block_components`` limits the number of vector
    components a task holds from either side and does not affect the result.

    A query never matches its own id. Queries with the same id share one ranking, whereas duplicate candidates
    are ranked separately. Shorter vectors are zero-padded. Rows with a null id, vector or component are
    ignored. Scores that overflow a long are clamped to +/-(2^63 - 1).
    """
    queries, query_count, query_width = _deduplicate_vectors(queries, "queries")
    candidates, candidate_count, candidate_width = _deduplicate_vectors(
        candidates, "candidates"
    )
    width = max(query_width, candidate_width, 1)
    num_query_blocks = max(1, math.ceil(query_count * width / block_components))
    cores = queries.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = math.ceil(
        max(candidate_count * width / block_components, cores / num_query_blocks)
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, candidate_block.sort_by("vec_id"), width, k)

    query_groups = _group_by_block_pair(
        queries, _hash_to_block(num_query_blocks), _explode_blocks(num_candidate_blocks)
    )
    candidate_groups = _group_by_block_pair(
        candidates,
        _explode_blocks(num_query_blocks),
        _hash_to_block(num_candidate_blocks),
    )
    hits = query_groups.cogroup(candidate_groups).applyInArrow(search, HIT_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        hits.selectExpr(
            "query_id",
            "score",
            f"explode(array_repeat(vec_id, int(least(copies, {k})))) AS vec_id",
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _deduplicate_vectors(df: DataFrame, label: str) -> tuple[DataFrame, int, int]:
    """Return the distinct valid rows with their ``copies``, their row count, and the maximum vector size."""
    deduplicated = df.groupBy(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).count()
    # Materialize first so the optimizer cannot inline the expression that computes the vector into the filter.
    deduplicated = materialize_and_release(
        deduplicated.toDF("vec_id", "vector", "copies"), label
    )
    valid_df = deduplicated.filter(isnotnull("vec_id") & forall("vector", isnotnull))
    count, width = valid_df.agg(F.count("*"), F.max(array_size("vector"))).first()
    return valid_df, count, width or 0


def _hash_to_block(num_blocks: int) -> Column:
    return pmod(F.hash("vec_id", "vector"), lit(num_blocks))


def _explode_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _group_by_block_pair(
    df: DataFrame, query_block: Column, candidate_block: Column
) -> GroupedData:
    keyed_df = df.select(
        "*", query_block.alias("query_block"), candidate_block.alias("candidate_block")
    )
    return repartition_without_coalescing(
        keyed_df, "query_block", "candidate_block"
    ).groupBy("query_block", "candidate_block")


class _Columns(NamedTuple):
    """Vectors stored with one row per dimension, plus each vector's residual norm after every step."""

    ids: np.ndarray
    values: np.ndarray
    remaining: np.ndarray

    def part(self, start: int, size: int) -> "_Columns":
        return _Columns(*(array[..., start : start + size] for array in self))


def _to_columnar(ids: np.ndarray, values: np.ndarray) -> _Columns:
    squared_norms = np.add.reduceat(
        np.square(values.astype(float)), np.arange(0, len(values), DIMENSIONS_PER_STEP)
    )
    residual_norms = np.zeros_like(squared_norms)
    # Add a small margin so that rounding errors cannot make a bound too tight.
    residual_norms[:-1] = np.sqrt(np.cumsum(squared_norms[:0:-1], axis=0)[::-1]) * (
        1 + 1e-9
    )
    return _Columns(ids, values, residual_norms)


def _search_blocks(
    query_block: pa.Table, candidate_block: pa.Table, width: int, k: int
) -> pa.Table:
    query_matrix, candidate_matrix = (
        to_padded_matrix(block["vector"], width)
        for block in (query_block, candidate_block)
    )
    squared_matrices = [
        np.square(matrix, dtype=float) for matrix in (query_matrix, candidate_matrix)
    ]
    dimension_order = np.argsort(
        -math.prod(squares.sum(axis=0) for squares in squared_matrices)
    )
    score_bound = math.prod(
        math.sqrt(squares.sum(axis=1).max(initial=1)) for squares in squared_matrices
    )
    exact_dtype = (
        np.float64
        if score_bound < DOUBLE_EXACT_LIMIT
        else np.int64 if score_bound < LONG_EXACT_LIMIT else object
    )
    queries = _to_columnar(
        query_block["vec_id"].to_numpy(),
        query_matrix.T[dimension_order].astype(exact_dtype, order="C"),
    )
    candidates = _to_columnar(
        candidate_block["vec_id"].to_numpy(),
        candidate_matrix.T[dimension_order].astype(exact_dtype, order="C"),
    )

    hits = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(query_block), QUERIES_PER_TILE):
        hits.append(
            _find_top_hits(queries.part(start, QUERIES_PER_TILE), candidates, k)
            + [[start], [0], [0]]
        )
    query_idx, candidate_idx, scores = np.concatenate(hits, axis=1)
    copies = candidate_block["copies"].to_numpy()[candidate_idx]
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": candidates.ids[candidate_idx],
            "score": scores,
            "copies": copies,
        }
    )


def _find_top_hits(queries: _Columns, candidates: _Columns, k: int) -> np.ndarray:
    """Return the top hits as three rows: query index, candidate index and score.

    Small tiles are searched first to establish pruning thresholds early.
    """
    top_hits = np.zeros((3, 0), np.int64)
    exact_dtype = queries.values.dtype
    thresholds = np.full(
        len(queries.ids),
        -2 * LONG_EXACT_LIMIT if exact_dtype == np.int64 else -math.inf,
        exact_dtype,
    )
    start, tile_size = 0, FIRST_TILE
    while start < len(candidates.ids):
        top_hits = np.concatenate(
            [
                top_hits,
                _find_hits_reaching_threshold(
                    queries, candidates.part(start, tile_size), thresholds
                )
                + [[0], [start], [0]],
            ],
            1,
        )
        top_hits = top_hits[:, np.lexsort([top_hits[1], -top_hits[2], top_hits[0]])]
        ranks = positions_within_runs(top_hits[0])
        query_idx, _, kth_scores = top_hits[:, ranks == k - 1]
        # Candidates are sorted by id, so a later one loses ties and must strictly exceed the k-th score.
        thresholds[query_idx] = kth_scores.astype(exact_dtype) + 1
        top_hits = top_hits[:, ranks < k]
        start = start + tile_size
        tile_size = min(2 * tile_size, LARGEST_TILE)
    return top_hits


def _find_hits_reaching_threshold(
    queries: _Columns, tile: _Columns, thresholds: np.ndarray
) -> np.ndarray:
    """Return the query index, candidate index and score of each pair that scores at least its query's threshold."""
    steps = enumerate(
        slice(start, start + DIMENSIONS_PER_STEP)
        for start in range(0, len(tile.values), DIMENSIONS_PER_STEP)
    )
    scores = np.zeros((len(queries.ids), len(tile.ids)), thresholds.dtype)
    active_mask = queries.ids[:, None] != tile.ids
    for step, dimensions in steps:
        scores += queries.values[dimensions].T @ tile.values[dimensions]
        active_mask &= (
            np.outer(queries.remaining[step], tile.remaining[step])
            >= thresholds[:, None] - scores
        )
        if np.count_nonzero(active_mask) * COMPACTED_COST < active_mask.size:
            break

    query_idx, candidate_idx = np.divmod(np.flatnonzero(active_mask), len(tile.ids))
    scores = scores[query_idx, candidate_idx]
    for step, dimensions in steps:
        scores += (
            queries.values[dimensions, query_idx]
            * tile.values[dimensions, candidate_idx]
        ).sum(axis=0)
        active_mask = (
            queries.remaining[step, query_idx] * tile.remaining[step, candidate_idx]
            >= thresholds[query_idx] - scores
        )
        query_idx = query_idx[active_mask]
        candidate_idx = candidate_idx[active_mask]
        scores = scores[active_mask]
    return np.stack(
        [query_idx, candidate_idx, scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)]
    )
