-- uses: linked_predictions
SELECT message_id, entity_no, update_no, trip_id, route_id, stop_id, feed_timestamp, arrival_time,
    previous_arrival_time, prediction_drift_seconds
FROM linked_predictions
