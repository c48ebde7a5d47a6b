"""Approximate aggregations using mergeable sketches with bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from ridegauge.functions.clock import SECONDS_PER_HOUR, epoch_to_timestamp, floor_to

# The relative rank error of the percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
PERCENTILES = (50, 90, 99)

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_drift_percentiles(signals: DataFrame) -> DataFrame:
    """Estimate percentiles of absolute drift per route, plus an overall row with a null ``route_id``."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    return (
        signals.rollup("route_id")
        .agg(
            count("*").alias("signal_count"),
            percentile_approx(
                F.abs("prediction_drift_seconds"), quantiles, PERCENTILE_ACCURACY
            ).alias("values"),
        )
        .withColumns(
            {
                f"p{percent}": col("values")[index]
                for index, percent in enumerate(PERCENTILES)
            }
        )
        .drop("values")
    )


def estimate_distinct_trips_and_stops(predictions: DataFrame) -> DataFrame:
    """Estimate distinct trips and stops per route and hour, per route, and overall by merging hourly HLL sketches."""
    hour = epoch_to_timestamp(floor_to(col("feed_timestamp"), SECONDS_PER_HOUR))
    hourly = predictions.groupBy("route_id", hour.alias("hour_start")).agg(
        count("*").alias("predictions"),
        hll_sketch_agg("trip_id", HLL_LG_CONFIG_K).alias("trips"),
        hll_sketch_agg("stop_id", HLL_LG_CONFIG_K).alias("stops"),
    )
    return hourly.rollup("route_id", "hour_start").agg(
        F.sum("predictions").alias("prediction_count"),
        hll_sketch_estimate(hll_union_agg("trips")).alias("trip_estimate"),
        hll_sketch_estimate(hll_union_agg("stops")).alias("stop_estimate"),
    )


def find_frequent_routes(itineraries: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find every route with at least ``min_share`` of all requested legs; routes just below it may also appear."""
    # The count error is at most 3.5 / max_items_tracked of the total, well within the 10% margin on ``min_share``.
    threshold = 0.9 * min_share
    max_items_tracked = int(100 / min_share)
    top_k = int(2 / min_share)
    return (
        itineraries.select(explode("route_ids").alias("route_id"))
        .selectExpr(
            f"approx_top_k(route_id, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total_legs",
        )
        .selectExpr("inline(top) AS (route_id, leg_estimate)", "total_legs")
        .filter(col("leg_estimate") >= threshold * col("total_legs"))
    )
