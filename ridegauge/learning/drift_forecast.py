"""One-window-ahead forecast of route drift, using linear regression on the change from the previous window.

Drift is mean-reverting: after unusually high or low values it moves back towards the second-to-last window
and towards the route's mean. A route with constant drift, at any level, is forecast to stay at that level.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, greatest, lit, max_by, when

from ridegauge.functions.clock import utc_date
from ridegauge.learning.model import INTERCEPT, Model, fit_coefficients
from ridegauge.operators.drift import MEAN_DRIFT, ROUTE_WINDOW_KEY

FEATURES = {
    "towards_earlier": "coalesce(earlier_drift - previous_drift, 0)",
    "towards_usual": "coalesce(usual_drift - previous_drift, 0)",
}
BASELINE_COEFFICIENTS = dict.fromkeys([*FEATURES, INTERCEPT], 0.0)
RIDGE_PENALTY = 0.01


def build_lag_features(route_windows: DataFrame) -> DataFrame:
    """Build the lag features available for each route as of ``window_start``.

    ``previous_drift`` is from the window ending at that time, ``earlier_drift`` from the one before it, and
    ``usual_drift`` is the running mean for the UTC day. If windows share an end time, the latest start is used.
    """
    running_day_window = Window.partitionBy(
        "route_id", utc_date(col("window_end"))
    ).orderBy("window_end")
    drift_by_end = (
        _select_actual_drift(route_windows)
        .groupBy("route_id", "window_end")
        .agg(
            F.max("window_start").alias("since"),
            max_by("actual_drift", "window_start").alias("drift"),
        )
    )
    lagged = drift_by_end.selectExpr(
        "route_id", "window_end AS since", "drift AS earlier_drift"
    )
    return (
        drift_by_end.join(lagged, ["route_id", "since"], "left")
        .withColumn(
            "usual_drift",
            avg(_null_if_not_finite(col("drift"))).over(running_day_window),
        )
        .selectExpr(
            "route_id",
            "window_end AS window_start",
            "drift AS previous_drift",
            "earlier_drift",
            "usual_drift",
        )
    )


def build_training_examples(route_windows: DataFrame) -> DataFrame:
    """Return ``actual_drift`` and the :func:`build_lag_features` columns for windows that directly follow another."""
    return _select_actual_drift(route_windows).join(
        build_lag_features(route_windows), ["route_id", "window_start"]
    )


def train(examples: DataFrame) -> Model:
    """Fit on the finite rows of :func:`build_training_examples`. With too little variation, use a naive forecast."""
    labelled = examples.withColumn("change", expr("actual_drift - previous_drift"))
    squared_norm = sum(expr(feature) ** 2 for feature in FEATURES.values())
    valid_examples = labelled.filter(
        _null_if_not_finite(squared_norm + col("change") ** 2).isNotNull()
    )
    if valid_examples.filter(squared_norm > 0).count() <= len(FEATURES):
        return Model(BASELINE_COEFFICIENTS)
    estimator = LinearRegression(
        labelCol="change", solver="normal", regParam=RIDGE_PENALTY, fitIntercept=False
    )
    return Model(fit_coefficients(estimator, valid_examples, FEATURES))


def with_forecast(lag_features: DataFrame, model: Model) -> DataFrame:
    """Add a finite, non-negative ``forecast_drift`` to :func:`build_lag_features` or :func:`build_training_examples` rows."""
    previous = col("previous_drift")
    forecast = coalesce(
        *map(
            _null_if_not_finite,
            (previous + model.weighted_sum(FEATURES), previous, col("usual_drift")),
        )
    )
    return lag_features.withColumn("forecast_drift", greatest(forecast, lit(0.0)))


def _null_if_not_finite(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), value)


def _select_actual_drift(route_windows: DataFrame) -> DataFrame:
    windows_with_drift = route_windows.filter(col(MEAN_DRIFT).isNotNull())
    return windows_with_drift.select(
        *ROUTE_WINDOW_KEY, col(MEAN_DRIFT).alias("actual_drift")
    )
