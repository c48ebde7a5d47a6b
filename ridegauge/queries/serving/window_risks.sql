SELECT *,
    CASE WHEN avg_abs_prediction_drift_seconds + stddev_prediction_drift_seconds IS NOT NULL THEN
        0.5 * least(avg_abs_prediction_drift_seconds / 300, 1) + 0.5 * least(stddev_prediction_drift_seconds / 300, 1)
    END AS risk,
    risk > 0.5 AND update_count > 0 AND stop_count > 0 AS unstable
FROM stored_route_windows
