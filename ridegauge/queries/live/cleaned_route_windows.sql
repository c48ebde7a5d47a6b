-- uses: flatten_predictions
WITH once AS (
    SELECT DISTINCT ON (trip_id, stop_id, start_date, feed_timestamp) *
    FROM flatten_predictions
    WHERE arrival_time <> 0 AND feed_timestamp <> 0
    ORDER BY message_id, entity_no, update_no
), signals AS (
    SELECT *, arrival_time - lag(arrival_time) OVER series AS prediction_drift_seconds
    FROM once
    WINDOW series AS (PARTITION BY trip_id, stop_id, start_date ORDER BY feed_timestamp)
    QUALIFY prediction_drift_seconds IS NOT NULL
)
SELECT route_id, to_timestamp(floor(feed_timestamp / 120) * 120) AS window_start,
    to_timestamp(floor(feed_timestamp / 120) * 120 + 120) AS window_end,
    avg(abs(prediction_drift_seconds)) AS avg_abs_prediction_drift_seconds,
    stddev_pop(abs(prediction_drift_seconds)) AS stddev_prediction_drift_seconds,
    count(*) AS update_count, count(DISTINCT trip_id) AS trip_count, count(DISTINCT stop_id) AS stop_count
FROM signals
GROUP BY ALL
