-- uses: stop_updates, stage_stop_times
WITH scheduled AS (
    SELECT trip_id, stop_id, list(arrival_seconds) AS timetabled
    FROM stage_stop_times WHERE arrival_seconds IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT *, list_contains(timetabled, nullif(arrival_time, 0) - arrival_delay - epoch(service_date)::BIGINT) AS agrees
    FROM stop_updates LEFT JOIN scheduled USING (trip_id, stop_id)
)
SELECT feed, count(*) AS prediction_count, count(arrival_delay) AS with_arrival_delay,
    count(departure_delay) AS with_departure_delay, count(*) FILTER (arrival_delay <> 0) AS nonzero_arrival_delay,
    count(agrees) AS checkable_count, count(*) FILTER (agrees) AS agreeing_count
FROM judged
GROUP BY ALL
