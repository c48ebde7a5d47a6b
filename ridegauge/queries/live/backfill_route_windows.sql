-- uses: prediction_drift
SELECT route_id, to_timestamp(floor(feed_timestamp / 600) * 600) AS window_start,
    to_timestamp(floor(feed_timestamp / 600) * 600 + 600) AS window_end,
    avg(abs(prediction_drift_seconds)) AS avg_abs_prediction_drift_seconds,
    stddev_pop(abs(prediction_drift_seconds)) AS stddev_prediction_drift_seconds,
    count(*) AS update_count, count(DISTINCT trip_id) AS trip_count, count(DISTINCT stop_id) AS stop_count
FROM prediction_drift
GROUP BY ALL
