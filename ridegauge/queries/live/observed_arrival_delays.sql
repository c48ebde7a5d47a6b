-- uses: stop_updates, stage_stop_times
WITH last_words AS (
    SELECT DISTINCT ON (service_date, trip_id, stop_id) *
    FROM stop_updates
    WHERE arrival_time <> 0 AND feed_timestamp <> 0 AND service_date IS NOT NULL
    ORDER BY feed_timestamp DESC, message_id DESC, entity_no DESC, update_no DESC
)
SELECT DISTINCT ON (service_date, trip_id, stop_id)
    service_date, trip_id, stop_id, route_id, feed_timestamp,
    epoch(service_date)::BIGINT + arrival_seconds AS scheduled_time, p.arrival_time AS observed_time,
    observed_time - scheduled_time AS delay_seconds
FROM last_words p JOIN stage_stop_times USING (trip_id, stop_id)
WHERE p.arrival_time <= feed_timestamp + 120 AND arrival_seconds IS NOT NULL
ORDER BY abs(delay_seconds), scheduled_time
