"""Connected components for grouping near duplicates."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ridegauge.llm.corpus import materialize_and_release
from ridegauge.network.complexes import link_to_component_roots
from ridegauge.operators.joins import lookup_join

EDGE_SCHEMA = "high long, low long"


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = 1 << 20
) -> DataFrame:
    """Add a ``minimum`` column to ``nodes`` with the smallest ``value`` in each ``node``'s connected component.

    Isolated nodes get their own value. ``edges`` is a materialized table with one pair of nodes per row. Each task
    first contracts ``edges_per_task`` edges at a time with union-find; alternating large-star and small-star steps
    then merge the components across tasks.
    """
    num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    star_edges = link_to_component_roots(
        edges.coalesce(num_tasks).mapInArrow(
            partial(_contract_edges, limit=edges_per_task), EDGE_SCHEMA
        )
    )
    nodes_with_root = nodes.join(
        star_edges.toDF("node", "root"), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    nodes_with_root = materialize_and_release(nodes_with_root, "components")
    component_minima = nodes_with_root.groupBy("root").agg(
        F.min("value").alias("minimum")
    )
    return lookup_join(nodes_with_root, component_minima, ["root"], ["node"]).drop(
        "root"
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in place. ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return a spanning forest with one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, endpoints[: len(src)], endpoints[len(src) :])
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]})


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered, num_edges = [first_batch], len(first_batch)
        while num_edges < limit and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            num_edges += len(batch)
        yield from build_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffered).columns)
        ).to_batches()
