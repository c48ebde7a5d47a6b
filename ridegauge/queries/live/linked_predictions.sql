-- uses: stop_updates
SELECT *, lag(arrival_time) OVER series AS previous_arrival_time,
    lag(feed_timestamp) OVER series AS previous_feed_timestamp,
    arrival_time - previous_arrival_time AS prediction_drift_seconds
FROM stop_updates
WINDOW series AS (PARTITION BY trip_id, stop_id ORDER BY message_id, entity_no, update_no)
QUALIFY previous_arrival_time IS NOT NULL
