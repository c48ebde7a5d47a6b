"""Station centrality: PageRank over the station graph, with edges weighted by scheduled trips."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from ridegauge.network.calls import TRIP, stopping_patterns
from ridegauge.operators.joins import (
    LOW_SKEW_SALTS,
    fits_broadcast,
    lookup_join,
    many_to_many_join,
)
from ridegauge.operators.ordering import integer_order_block, with_lag_columns
from ridegauge.storage.scratch import materialized, iterate_until_converged

DAMPING = 0.85
RELATIVE_ERROR = 0.01

# Iterations run in one job before the ranks are materialized and checked for convergence.
ITERATIONS_PER_JOB = 8


def station_centrality(
    stop_times: DataFrame, stops: DataFrame, tolerance: float = RELATIVE_ERROR
) -> DataFrame:
    """Return the ``centrality`` of every station with a call.

    Values sum to 1, and each has a relative error of at most ``tolerance``.
    """
    with (
        materialized(
            stopping_patterns(stop_times, stops).distinct(), "patterns"
        ) as calls,
        materialized(build_station_edges(calls), "hops") as edges,
    ):
        return page_rank(calls.select("station_id").distinct(), edges, tolerance)


def build_station_edges(calls: DataFrame) -> DataFrame:
    """Count the ``trips`` that go directly from ``station_id`` to a different station, the ``target``."""
    arrivals = calls.selectExpr(
        *TRIP, "stop_sequence AS next_sequence", "station_id AS target"
    )
    sequences = arrivals.select(
        *TRIP, "next_sequence", integer_order_block("next_sequence")
    ).distinct()
    sequence_pairs = with_lag_columns(
        sequences, TRIP, ["next_sequence"], {"stop_sequence": "next_sequence"}
    )
    departures = lookup_join(
        calls,
        sequence_pairs,
        [*TRIP, "stop_sequence"],
        ["station_id"],
        salts=LOW_SKEW_SALTS,
    )
    return (
        many_to_many_join(
            departures, arrivals, [*TRIP, "next_sequence"], ["station_id"]
        )
        .filter("station_id != target")
        .select(*TRIP, "trip_count", "station_id", "target")
        .distinct()
        .groupBy("station_id", "target")
        .agg(F.sum("trip_count").alias("trips"))
    )


def page_rank(
    stations: DataFrame, edges: DataFrame, tolerance: float = RELATIVE_ERROR
) -> DataFrame:
    """Compute the weighted PageRank of ``stations`` over the ``edges`` from :func:`build_station_edges`.

    Redistributing the rank of dangling nodes would only scale all ranks by the same factor. That rank is dropped
    instead and the result is normalized once at the end, so no iteration needs a global sum.
    """
    outgoing_totals = edges.groupBy("station_id").agg(F.sum("trips").alias("all_trips"))
    edges_with_totals = lookup_join(edges, outgoing_totals, ["station_id"], ["target"])
    normalized_edges = edges_with_totals.selectExpr(
        "station_id", "target", "trips / all_trips AS share"
    )
    # Zero-weight self-loops keep stations with no incoming edges in the ranks.
    self_loops = stations.selectExpr(
        "station_id", "station_id AS target", "0D AS share"
    )

    with materialized(self_loops.union(normalized_edges), "flows") as transitions:
        can_broadcast = fits_broadcast(transitions)
        updated_rank = expr(f"{1 - DAMPING}D + {DAMPING}D * sum(share * rank) AS rank")
        previous_rank = expr("max(if(station_id = target, rank, NULL)) AS rank_before")

        def run_iterations(ranks: DataFrame) -> DataFrame:
            for _ in range(ITERATIONS_PER_JOB):
                if can_broadcast:
                    contributions = ranks.join(broadcast(transitions), "station_id")
                else:
                    contributions = lookup_join(
                        transitions,
                        ranks,
                        ["station_id"],
                        ["target"],
                        salts=LOW_SKEW_SALTS,
                    )
                ranks = contributions.groupBy(col("target").alias("station_id")).agg(
                    updated_rank, previous_rank
                )
            return ranks

        def has_converged(ranks: DataFrame) -> bool:
            count, max_change = ranks.selectExpr(
                "count(*)", "max(abs(rank - rank_before) / rank)"
            ).first()
            return not count or max_change * _error_bound_factor(count) <= tolerance

        initial_ranks = transitions.filter("station_id = target").selectExpr(
            "station_id", "1D AS rank", "0D AS rank_before"
        )
        ranks = iterate_until_converged(
            initial_ranks, run_iterations, has_converged, "ranks"
        )
    (total,) = ranks.agg(F.sum("rank")).first()
    return ranks.select("station_id", (col("rank") / total).alias("centrality"))


def _error_bound_factor(num_stations: int) -> float:
    """Return the factor that turns an iteration's largest relative change into a bound on its relative error.

    The change ``j`` iterations later is no larger, and is at most ``DAMPING ** j`` of the total change, while no
    rank is below ``1 - DAMPING``. Normalizing the ranks to sum to 1 can double the error.
    """
    return 2 * (math.log((1 - DAMPING) / num_stations, DAMPING) + 1 / (1 - DAMPING))
