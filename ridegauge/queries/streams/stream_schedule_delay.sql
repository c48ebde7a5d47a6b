-- uses: stop_updates, stage_stop_times
WITH delays AS (
    SELECT DISTINCT ON (message_id, entity_no, update_no)
        route_id, feed_timestamp, p.arrival_time - epoch(service_date)::BIGINT - arrival_seconds AS delay
    FROM stop_updates p JOIN stage_stop_times USING (trip_id, stop_id)
    WHERE p.arrival_time <> 0 AND feed_timestamp <> 0 AND delay IS NOT NULL
    ORDER BY abs(delay), arrival_seconds
)
SELECT route_id, to_timestamp(floor(feed_timestamp / 120) * 120) AS window_start,
    to_timestamp(floor(feed_timestamp / 120) * 120 + 120) AS window_end,
    count(*) AS prediction_count, avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds,
    count(*) FILTER (delay > 300) AS late_count
FROM delays
GROUP BY ALL
