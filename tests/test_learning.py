"""Tests for the ML models. Predictions are evaluated on held-out days and windows."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from ridegauge.learning import arrival_correction, drift_forecast, service_profiles
from ridegauge.learning.model import Model
from ridegauge.queries import learning
from ridegauge.queries.definitions import build_definition_sql
from ridegauge.session import create_literal_df
from ridegauge.storage.warehouse import ARRIVAL_MODEL, DRIFT_MODEL
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.samples import utc_datetime, make_df, make_route_window, write_tables

HOURLY_TRIPS_SCHEMA = "route_id string, hour_of_day int, trips_per_hour bigint"


def mean_squared_error(errors: pd.Series) -> float:
    assert np.isfinite(errors).all()
    return (errors**2).mean()


def query_after_first_day(name: str, columns: list[str], data_dir: str):
    subquery = f"SELECT * FROM ({build_definition_sql(name)}) QUALIFY service_date > min(service_date) OVER ()"
    return run_sql(f"SELECT {', '.join(columns)} FROM ({subquery})", data_dir)


def test_arrival_correction_beats_feed_baseline_on_held_out_days(
    spark, tables, warehouse
):
    result_df = learning.learn_arrival_correction(spark, tables, warehouse)
    examples_df = result_df.drop("predicted_error_seconds")
    assert_same_rows(
        examples_df,
        query_after_first_day("prediction_errors", examples_df.columns, tables),
    )
    scored_pdf = result_df.toPandas()
    assert mean_squared_error(
        scored_pdf.error_seconds - scored_pdf.predicted_error_seconds
    ) < mean_squared_error(scored_pdf.error_seconds)

    unseen_df = spark.sql(
        "SELECT 1L AS message_id, 'new' AS route_id, 1600L AS arrival_time, 1000L AS feed_timestamp"
    )
    corrected_df = arrival_correction.with_predicted_error(
        unseen_df, Model.load(warehouse.table(ARRIVAL_MODEL))
    )
    assert 0 < corrected_df.first().predicted_error_seconds < 60


def test_drift_forecast_beats_previous_window_baseline(spark, tables, warehouse):
    result_df = learning.forecast_route_drift(spark, tables, warehouse=warehouse)
    assert_same_rows(
        result_df.drop("forecast_drift"),
        run_sql(build_definition_sql("windows_to_forecast"), tables),
    )
    scored_pdf = result_df.toPandas()
    errors = scored_pdf[["forecast_drift", "previous_drift"]].sub(
        scored_pdf.actual_drift, axis=0
    )
    assert mean_squared_error(errors.forecast_drift) < mean_squared_error(
        errors.previous_drift
    )

    spike_windows = [
        make_route_window("new", 120 * i, drift)
        for i, drift in enumerate([20.0, 20.0, 500.0])
    ]
    features_df = drift_forecast.build_lag_features(
        make_df(spark, "stored_route_windows", spike_windows)
    ).filter("previous_drift = 500")
    forecast_df = drift_forecast.with_forecast(
        features_df, Model.load(warehouse.table(DRIFT_MODEL))
    )
    assert 100 < forecast_df.first().forecast_drift < 500


@pytest.mark.parametrize("high_since", [0, 30])
def test_forecast_is_robust_to_outlier_route(spark, tmp_path, high_since):
    noise = np.random.default_rng(0).normal(40, 10, (60, 60))
    windows = [
        make_route_window(f"{route}", 120 * i, drift)
        for (route, i), drift in np.ndenumerate(noise)
    ]
    windows += [
        make_route_window("high", 120 * i, 5000.0) for i in range(high_since, 60)
    ]
    data_dir = write_tables(tmp_path, stored_route_windows=windows)
    scored_pdf = learning.forecast_route_drift(
        spark, data_dir, utc_datetime(120 * 30)
    ).toPandas()
    errors = scored_pdf[["forecast_drift", "previous_drift"]].sub(
        scored_pdf.actual_drift, axis=0
    )
    assert mean_squared_error(errors.forecast_drift) < 0.6 * mean_squared_error(
        errors.previous_drift
    )


def test_outlier_bounds_are_derived_from_training_data(spark):
    # Simulate a ferry with prediction horizons of hours and errors of 10% of the horizon, plus one corrupt timestamp.
    rows = [(1, "A", f"t{i}", 1 + 10_000 * i, 1, 1000 * i) for i in range(1, 201)]
    time_fields = "arrival_time long, feed_timestamp long, error_seconds long"
    schema = f"message_id long, route_id string, trip_id string, {time_fields}"
    model = arrival_correction.train(
        create_literal_df(spark, [*rows, (1, "A", "t0", 2**50, 1, -(2**50))], schema)
    )
    prediction = arrival_correction.with_predicted_error(
        create_literal_df(spark, rows[:1], schema), model
    ).first()
    assert 600 < prediction.predicted_error_seconds <= 1000


def test_forecast_has_no_leakage_from_current_or_future_windows(spark, tmp_path):
    def collect_forecasts(last_drift: float) -> list[tuple]:
        drifts = [float(i * 37 % 50) for i in range(30)] + [last_drift]
        windows = [
            make_route_window("A", 120 * i, drift) for i, drift in enumerate(drifts)
        ]
        data_dir = write_tables(
            tmp_path / f"{last_drift}", stored_route_windows=windows
        )
        return collect_sorted_rows(
            learning.forecast_route_drift(spark, data_dir, utc_datetime(2400)).drop(
                "actual_drift"
            )
        )

    assert collect_forecasts(1.0) == collect_forecasts(900.0)


def test_forecast_falls_back_to_previous_window_without_training_data(spark, tmp_path):
    drifts = [7.0, -1.0, np.inf, 2.0, None, 3.0]
    windows = [make_route_window("A", 120 * i, drift) for i, drift in enumerate(drifts)]
    result_df = learning.forecast_route_drift(
        spark, write_tables(tmp_path, stored_route_windows=windows), utc_datetime(0)
    )
    assert_same_rows(
        result_df.select("forecast_drift"), [(7.0,), (0.0,), ((7.0 - 1.0) / 2,)]
    )


def test_clustering_is_near_optimal_and_independent_of_row_order(spark):
    trip_counts = np.random.default_rng(0).integers(1, 20, (8, 3))
    profiles = trip_counts / trip_counts.sum(axis=1, keepdims=True)
    min_inertia = min(
        sum(
            profiles[labels == cluster].var(axis=0).sum() * (labels == cluster).sum()
            for cluster in set(labels)
        )
        for labels in map(np.array, product(range(3), repeat=len(trip_counts)))
    )
    rows = [
        (f"{route}", hour, int(count))
        for (route, hour), count in np.ndenumerate(trip_counts)
    ]
    forward_result, reversed_result = (
        collect_sorted_rows(
            service_profiles.cluster_routes(
                create_literal_df(spark, ordered_rows, HOURLY_TRIPS_SCHEMA), 3
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert sum(distance**2 for *_, distance in forward_result) <= 1.3 * min_inertia
    assert_same_rows(forward_result, reversed_result)


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    rows = [
        ("A", 1, 2),
        ("B", 25, 4),
        ("C", 8, 1),
        ("C", None, 5),
        ("C", -1, 5),
        (None, 3, 1),
    ]
    result_df = service_profiles.cluster_routes(
        create_literal_df(spark, rows, HOURLY_TRIPS_SCHEMA)
    )
    assert_same_rows(result_df, [("A", 2, 1, 0.0), ("B", 4, 1, 0.0), ("C", 1, 0, 0.0)])
