-- uses: route_visits
SELECT route_id, direction_id, service_id, stop_id, count(*) AS gap_count, avg(gap) / 60 AS avg_headway_minutes,
    max(gap) / 60 AS max_headway_minutes, stddev_samp(gap) / avg(gap) AS headway_variability_ratio
FROM (
    SELECT *, arrival_seconds - lag(arrival_seconds) OVER line AS gap
    FROM route_visits
    WINDOW line AS (PARTITION BY route_id, direction_id, service_id, stop_id ORDER BY arrival_seconds)
)
WHERE gap BETWEEN 60 AND 7200
GROUP BY ALL
