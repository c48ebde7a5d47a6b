-- uses: live_route_windows
SELECT route_id, window_end, update_count,
    0.5 * least(avg_abs_prediction_drift_seconds / 300, 1) + 0.5 * least(stddev_prediction_drift_seconds / 300, 1)
        AS risk,
    if(risk > 0.5, 'unstable realtime predictions', NULL) AS explanation
FROM live_route_windows
QUALIFY window_end = max(window_end) OVER (PARTITION BY route_id)
