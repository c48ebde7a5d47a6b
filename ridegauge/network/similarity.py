"""Similarity join that finds routes with largely overlapping station sets.

Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): with each
route's stations sorted by ascending frequency, two similar routes must share a station in their prefixes.
Candidate pairs are generated from these rare stations only, never from a hub, and are then verified against
the full sets. There are no false negatives.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ridegauge.functions.fingerprints import fingerprint
from ridegauge.operators.joins import LOW_SKEW_SALTS, lookup_join, many_to_many_join
from ridegauge.operators.ordering import with_order_blocks, with_row_number
from ridegauge.storage.scratch import materialize

MIN_SIMILARITY = 0.5
PAIR_KEY = ("set_id", "size", "other_set_id", "other_size")


def find_similar_routes(
    visits: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return route pairs whose station sets have a Jaccard similarity of at least ``min_similarity``."""
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the least similarity must be above 0 and at most 1, not {min_similarity}"
        )
    route_stations = materialize(
        visits.select("route_id", "station_id").dropna().distinct(), "route-stations"
    )
    route_sets = route_stations.groupBy("route_id").agg(
        fingerprint("station_id").alias("set_id"), count("*").alias("size")
    )
    route_sets = materialize(route_sets, "route-sets")

    # Deduplicate identical station sets: each is compared with the others once, and its routes need no comparison.
    representatives = route_sets.groupBy("set_id", "size").agg(
        F.min("route_id").alias("route_id")
    )
    set_members = lookup_join(
        route_stations, representatives, ["route_id"], ["station_id"]
    ).drop("route_id")
    self_pairs = representatives.selectExpr(
        "set_id",
        "set_id AS other_set_id",
        "size AS shared_stations",
        "1D AS similarity",
    )
    set_pairs = _find_similar_sets(
        set_members, Fraction(str(min_similarity))
    ).unionByName(self_pairs)

    routes = route_sets.select("set_id", "route_id")
    pairs_with_route = lookup_join(set_pairs, routes, ["set_id"], ["other_set_id"])
    return (
        many_to_many_join(
            pairs_with_route, _with_other_prefix(routes), ["other_set_id"], ["route_id"]
        )
        .filter("set_id != other_set_id OR route_id < other_route_id")
        .selectExpr(
            "least(route_id, other_route_id) AS route_id",
            "greatest(route_id, other_route_id) AS other_route_id",
            "shared_stations",
            "similarity",
        )
    )


def _find_similar_sets(set_members: DataFrame, threshold: Fraction) -> DataFrame:
    # Add a fractional hash to spread stations with equal frequency across order blocks.
    station_freq = set_members.groupBy("station_id").agg(
        expr("count(*) + pmod(hash(station_id), 65536) / 65536 AS rarity")
    )
    set_members = materialize(
        lookup_join(set_members, station_freq, ["station_id"], ["set_id"]),
        "set-members",
    )
    ranked = with_row_number(
        with_order_blocks(set_members, "rarity"),
        ["set_id"],
        ["rarity", "station_id"],
        "place",
    )

    def select_prefix(min_overlap: Fraction) -> DataFrame:
        """Return each set's prefix: the stations at which at least ``min_overlap`` of the set still remains."""
        in_prefix = f"(size - place + 1) * {min_overlap.denominator} >= size * {min_overlap.numerator}"
        return ranked.filter(in_prefix).select("station_id", "set_id", "size")

    probe_prefix = _with_other_prefix(select_prefix(threshold))
    index_prefix = select_prefix(2 * threshold / (1 + threshold))
    candidates = (
        lookup_join(
            probe_prefix,
            index_prefix,
            ["station_id"],
            ["other_set_id"],
            salts=LOW_SKEW_SALTS,
        )
        .filter("size < other_size OR size = other_size AND set_id < other_set_id")
        .filter(f"size * {threshold.denominator} >= other_size * {threshold.numerator}")
        .select(*PAIR_KEY)
        .distinct()
    )
    stations = set_members.select("set_id", "station_id")
    candidate_stations = lookup_join(
        candidates, stations, ["set_id"], ["other_set_id"], salts=LOW_SKEW_SALTS
    )
    return (
        lookup_join(
            candidate_stations,
            _with_other_prefix(stations),
            ["other_set_id", "station_id"],
            ["set_id"],
            salts=LOW_SKEW_SALTS,
        )
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("shared_stations"))
        .withColumn(
            "similarity",
            expr("shared_stations / (size + other_size - shared_stations)"),
        )
        .filter(col("similarity") >= float(threshold))
        .drop("size", "other_size")
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "station_id" else f"other_{name}" for name in df.columns)
    )
