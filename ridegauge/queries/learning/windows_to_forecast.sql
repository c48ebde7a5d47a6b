SELECT DISTINCT ON (w.route_id, w.window_start, w.window_end)
    w.route_id, w.window_start, w.window_end,
    p.avg_abs_prediction_drift_seconds AS previous_drift, w.avg_abs_prediction_drift_seconds AS actual_drift
FROM stored_route_windows w JOIN stored_route_windows p ON p.route_id = w.route_id AND p.window_end = w.window_start
WHERE previous_drift IS NOT NULL AND actual_drift IS NOT NULL AND w.window_start >= TIMESTAMPTZ '2026-05-12 00:00:00+00'
ORDER BY p.window_start DESC
