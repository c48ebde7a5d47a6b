"""Transfer complexes: the connected components of stops linked by parent stations and permitted transfers.

Links are rewired by alternating large-star and small-star steps (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014) until every stop points to the minimum id in its complex. The number of
steps is logarithmic in the length of the longest chain, and no complex has to be collected into a single task.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ridegauge.operators.joins import lookup_join
from ridegauge.operators.transfers import FORBIDDEN_TRANSFER_TYPE
from ridegauge.storage.scratch import iterate_until_converged

EDGE_SCHEMA = "high string, low string"

# Number of Arrow batches of links that a task contracts together before the first star step.
BATCHES_PER_CONTRACTION = 32


def transfer_complexes(stops: DataFrame, transfer_rules: DataFrame) -> DataFrame:
    """Return each stop id with its ``complex_id`` and ``complex_size``. Both inputs must have a ``feed_id``."""
    nodes = stops.select("stop_id").filter("stop_id IS NOT NULL").distinct()
    parent_links = stops.filter("parent_station != ''").select(
        "feed_id", "stop_id", "parent_station"
    )
    permitted_transfers = transfer_rules.filter(
        ~col("transfer_type").eqNullSafe(FORBIDDEN_TRANSFER_TYPE)
    )
    links = parent_links.union(
        permitted_transfers.select("feed_id", "from_stop_id", "to_stop_id")
    ).toDF("feed_id", "one", "other")
    for endpoint in ("one", "other"):
        links = lookup_join(
            links, nodes.toDF(endpoint), [endpoint], ["one", "other"], "left_semi"
        )
    # Most complexes lie within one feed, so co-locating each feed's links reduces the number of iterations.
    links_by_feed = links.hint("rebalance", "feed_id").sortWithinPartitions("feed_id")
    root_links = connected_components(links_by_feed.select("one", "other"))

    non_root_counts = root_links.groupBy(col("low").alias("complex_id")).count()
    members = nodes.join(
        root_links.toDF("stop_id", "low"), "stop_id", "left"
    ).selectExpr("stop_id", "coalesce(low, stop_id) AS complex_id")
    return lookup_join(
        members, non_root_counts, ["complex_id"], ["stop_id"], "left"
    ).selectExpr("stop_id", "complex_id", "coalesce(count, 0) + 1 AS complex_size")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Run :func:`link_to_component_roots` on arbitrary string id pairs. Fastest if related pairs share a partition."""
    return link_to_component_roots(pairs.mapInArrow(_contract_edges, EDGE_SCHEMA))


def link_to_component_roots(links: DataFrame) -> DataFrame:
    """Given links from a ``high`` to a ``low`` id, link each non-root id to the minimum id in its component."""
    return iterate_until_converged(
        links,
        lambda current: _small_star(_large_star(current)),
        _is_star_forest,
        "links",
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    return lookup_join(links, min_neighbours, ["low"], ["high"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(links: DataFrame) -> DataFrame:
    joined = lookup_join(links, _min_neighbours(links), ["high"], ["low"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every id with an outgoing link appears in no other link."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of links with links to the minimum id of each connected component within that chunk."""
    for chunk in batched(batches, BATCHES_PER_CONTRACTION):
        endpoints = [
            column.combine_chunks() for column in pa.Table.from_batches(chunk).columns
        ]
        ids = pa.concat_arrays(endpoints).unique().sort()
        src, dst = (pc.index_in(endpoint, ids).to_numpy() for endpoint in endpoints)
        roots = np.arange(len(ids))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[src], roots[dst]),
                np.minimum(roots[src], roots[dst]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        yield pa.record_batch({"high": ids, "low": ids.take(roots)}).filter(
            roots != np.arange(len(ids))
        )
