SELECT *, count(*) OVER same AS copies
FROM stored_stop_windows
WINDOW same AS (PARTITION BY route_id, stop_id, window_start, window_end)
QUALIFY row_number() OVER (
    same ORDER BY ingestion_time DESC NULLS LAST, update_count DESC NULLS LAST, trip_count DESC NULLS LAST,
        avg_abs_prediction_drift_seconds DESC NULLS LAST, stddev_prediction_drift_seconds DESC NULLS LAST
) = 1
