-- uses: dated_trips, typed_calls, stop_updates
WITH named AS (
    SELECT DISTINCT feed, route_id, trip_id, service_date FROM stop_updates
), covering AS (
    SELECT DISTINCT feed, feed_id, route_id FROM named JOIN dated_trips USING (route_id, trip_id, service_date)
), spans AS (
    SELECT feed_id, trip_id, min(arrival_seconds) AS first_seconds, max(arrival_seconds) AS last_seconds
    FROM typed_calls
    GROUP BY ALL
), silent AS (
    SELECT feed_id, trip_id, service_date, route_id, line,
        epoch(service_date)::BIGINT + first_seconds AS scheduled_start,
        epoch(service_date)::BIGINT + last_seconds AS scheduled_end
    FROM dated_trips JOIN spans USING (feed_id, trip_id) ANTI JOIN named USING (trip_id, service_date)
)
SELECT silent.*, count(*) AS poll_count
FROM silent JOIN covering USING (feed_id, route_id) JOIN feed_messages USING (feed)
WHERE epoch(received_at) BETWEEN scheduled_start AND scheduled_end
GROUP BY ALL
