-- uses: signal_lateness
SELECT route_id, to_timestamp(floor(feed_timestamp / 120) * 120) AS window_start,
    to_timestamp(floor(feed_timestamp / 120) * 120 + 120) AS window_end,
    avg(abs(prediction_drift_seconds)) AS avg_abs_prediction_drift_seconds,
    stddev_pop(abs(prediction_drift_seconds)) AS stddev_prediction_drift_seconds,
    count(*) AS update_count, count(DISTINCT trip_id) AS trip_count, count(DISTINCT stop_id) AS stop_count
FROM signal_lateness
WHERE lateness IS NULL OR lateness < 0
GROUP BY ALL
