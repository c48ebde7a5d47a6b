"""Bias correction for predicted arrivals, accounting for the delay that vehicles typically accumulate en route.

Feeds assume that a vehicle keeps its current delay, so their error grows with the prediction horizon,
and faster on some routes than on others. The model is this error rate, fitted by least squares for the
whole network and for each route.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, lit

from ridegauge.learning.model import (
    Model,
    clip_to_limit,
    outlier_limit,
    shrink_route_effect,
)
from ridegauge.operators.observed import horizon_seconds
from ridegauge.storage.scratch import materialize

ERROR_RATE_TERM = "seconds_lost_per_second_ahead"
HORIZON_LIMIT_TERM = "longest_usual_horizon_seconds"


def train(errors: DataFrame) -> Model:
    """Fit on predictions labelled with ``error_seconds``. Error and horizon outlier limits come from the same data."""
    horizon_limit, error_limit = errors.agg(
        outlier_limit(horizon_seconds()), outlier_limit(col("error_seconds"))
    ).first()
    horizon = _clipped_horizon(horizon_limit)
    route_stats = errors.groupBy("route_id").agg(
        F.sum(horizon * clip_to_limit(col("error_seconds"), error_limit)).alias(
            "products"
        ),
        F.sum(horizon * horizon).alias("squares"),
        count_distinct("trip_id").alias("trips"),
    )
    route_stats = materialize(route_stats.filter("squares > 0"), "route-losses")
    (network_rate,) = route_stats.selectExpr(
        "coalesce(sum(products) / sum(squares), 0)"
    ).first()
    route_effect = shrink_route_effect(
        expr("products / squares") - network_rate, col("trips")
    )
    return Model(
        {ERROR_RATE_TERM: network_rate, HORIZON_LIMIT_TERM: horizon_limit},
        route_stats.select("route_id", route_effect.alias("value")),
    )


def with_predicted_error(predictions: DataFrame, model: Model) -> DataFrame:
    """Add ``predicted_error_seconds``, the correction to add to ``arrival_time``. Supports batch and streaming."""
    with_effects = model.with_route_effect(
        predictions, "route_id", "own_rate", "message_id"
    )
    error = (col("own_rate") + model.coefficients[ERROR_RATE_TERM]) * _clipped_horizon(
        model.coefficients[HORIZON_LIMIT_TERM]
    )
    return with_effects.select(
        *predictions.columns, error.alias("predicted_error_seconds")
    )


def _clipped_horizon(limit: float) -> Column:
    return greatest(clip_to_limit(horizon_seconds(), limit), lit(0.0))
