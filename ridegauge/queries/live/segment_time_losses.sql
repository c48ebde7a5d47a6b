-- uses: observed_arrival_delays
SELECT route_id, from_stop_id, stop_id AS to_stop_id, count(*) AS run_count,
       avg(scheduled_seconds) AS avg_scheduled_seconds, avg(lost_seconds) AS avg_lost_seconds,
       max(lost_seconds) AS max_lost_seconds
FROM (
    SELECT route_id, stop_id, lag(stop_id) OVER along_trip AS from_stop_id,
           scheduled_time - lag(scheduled_time) OVER along_trip AS scheduled_seconds,
           delay_seconds - lag(delay_seconds) OVER along_trip AS lost_seconds
    FROM observed_arrival_delays
    WINDOW along_trip AS (PARTITION BY service_date, trip_id ORDER BY scheduled_time, stop_id)
)
WHERE from_stop_id IS NOT NULL
GROUP BY ALL
