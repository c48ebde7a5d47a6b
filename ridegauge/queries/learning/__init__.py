"""Queries that train a model, save it, and return its predictions on held-out data."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ridegauge.learning import (
    arrival_correction,
    drift_forecast,
    service_profiles,
    transfer_misses,
)
from ridegauge.operators import observed
from ridegauge.operators.predictions import ARRIVAL_ORDER
from ridegauge.operators.transfers import explode_by_weight
from ridegauge.queries.live import flatten_predictions, observed_arrival_delays
from ridegauge.queries.timetable import route_hourly_frequency
from ridegauge.sources.tables import read_table, read_timetable
from ridegauge.storage.scratch import materialize
from ridegauge.storage.warehouse import (
    ARRIVAL_MODEL,
    DRIFT_MODEL,
    TRANSFER_MODEL,
    Warehouse,
)


def learn_arrival_correction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train on the first day and return the actual and estimated prediction errors for later days.

    The model is the per-route rate at which delay accumulates beyond what the feed predicts. Adding the estimated
    error to a prediction corrects it. The model is saved in ``warehouse``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    arrivals = materialize(observed_arrival_delays(spark, data_dir), "observed")
    errors = materialize(
        observed.prediction_errors(flatten_predictions(spark, data_dir), arrivals),
        "errors",
    )
    is_first_day = _is_earliest(errors, "start_date")
    model = arrival_correction.train(errors.filter(is_first_day)).save(
        warehouse.table(ARRIVAL_MODEL)
    )
    return arrival_correction.with_predicted_error(
        errors.filter(~is_first_day), model
    ).select(*ARRIVAL_ORDER, "route_id", "error_seconds", "predicted_error_seconds")


def learn_transfer_miss_risk(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train on the first day and return later transfers with their outcome, heuristic risk and miss probability.

    The probability depends on the scheduled slack and the typical delay of the two routes, so any scheduled
    transfer can be scored. The model is saved in ``warehouse``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    arrivals = materialize(observed_arrival_delays(spark, data_dir), "observed")
    examples = materialize(
        observed.label_transfer_outcomes(read_timetable(spark, data_dir), arrivals),
        "transfer-cases",
    )
    is_first_day = _is_earliest(examples, "service_date")
    trained_model = transfer_misses.train(
        examples.filter(is_first_day), arrivals.filter(is_first_day)
    )
    model = trained_model.save(warehouse.table(TRANSFER_MODEL))
    scored_transfers = transfer_misses.with_miss_probability(
        examples.filter(~is_first_day), model
    )
    return explode_by_weight(scored_transfers).selectExpr(
        "service_date",
        "from_trip_id",
        "from_stop_id",
        "to_trip_id",
        "to_stop_id",
        "slack_seconds",
        "risk_percent / 100 AS risk_score",
        "missed",
        "miss_probability",
    )


def forecast_route_drift(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = datetime(2026, 5, 12, tzinfo=UTC),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train on windows before ``train_until`` and return the previous, actual and forecast drift for the rest.

    Live risk assumes that the last window's drift persists; the forecast accounts for spikes decaying. Returns one
    row per window that directly follows another window of the same route. The model is saved in ``warehouse``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    examples = materialize(
        drift_forecast.build_training_examples(
            read_table(spark, data_dir, "stored_route_windows")
        ),
        "examples",
    )
    is_training = col("window_start") < train_until
    model = drift_forecast.train(examples.filter(is_training)).save(
        warehouse.table(DRIFT_MODEL)
    )
    return drift_forecast.with_forecast(examples.filter(~is_training), model).select(
        "route_id",
        "window_start",
        "window_end",
        "previous_drift",
        "actual_drift",
        "forecast_drift",
    )


def cluster_service_profiles(
    spark: SparkSession, data_dir: str, k: int = service_profiles.DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Group routes into ``k`` clusters by hourly service profile, so that similar routes can be compared.

    A route's profile is the share of its trip starts in each clock hour. Returns one row per route, with its
    cluster and its distance from the cluster centroid.
    """
    return service_profiles.cluster_routes(route_hourly_frequency(spark, data_dir), k)


def _is_earliest(df: DataFrame, date_col: str) -> Column:
    return col(date_col) == lit(df.agg(F.min(date_col)).first()[0])
