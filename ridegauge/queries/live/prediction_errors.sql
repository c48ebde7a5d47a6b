-- uses: stop_updates, observed_arrival_delays
SELECT p.*, o.observed_time - p.arrival_time AS error_seconds, p.arrival_time - p.feed_timestamp AS horizon
FROM stop_updates p JOIN observed_arrival_delays o USING (service_date, trip_id, stop_id)
WHERE p.arrival_time <> 0 AND p.feed_timestamp <> 0 AND p.feed_timestamp < o.feed_timestamp
