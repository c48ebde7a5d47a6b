-- uses: observed_arrival_delays
SELECT route_id, count(*) AS pair_count, count(*) FILTER (4 * observed_gap < scheduled_gap) AS bunched_count,
    avg(observed_gap) / 60 AS avg_observed_headway_minutes, avg(scheduled_gap) / 60 AS avg_scheduled_headway_minutes
FROM (
    SELECT route_id, observed_time - lag(observed_time) OVER queue AS observed_gap,
        abs(scheduled_time - lag(scheduled_time) OVER queue) AS scheduled_gap
    FROM observed_arrival_delays
    WINDOW queue AS (PARTITION BY route_id, stop_id, service_date ORDER BY observed_time, trip_id)
)
WHERE scheduled_gap BETWEEN 60 AND 7200
GROUP BY ALL
