SELECT window_end, avg(avg_abs_prediction_drift_seconds) AS drift
FROM stored_stop_windows
GROUP BY ALL
ORDER BY window_end NULLS LAST
LIMIT 200
