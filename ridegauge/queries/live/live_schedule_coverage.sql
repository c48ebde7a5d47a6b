-- uses: flatten_predictions
WITH live AS (SELECT DISTINCT route_id, trip_id, true AS is_live FROM flatten_predictions),
planned AS (
    SELECT DISTINCT route_id, trip_id, true AS is_planned FROM trips WHERE route_id IS NOT NULL AND trip_id IS NOT NULL
)
SELECT route_id, count(is_planned) AS scheduled_trips, count(is_live) AS live_trips,
    count(is_live) FILTER (is_planned) AS matched_trips,
    count(is_live) FILTER (is_planned IS NULL AND is_known) AS other_route_trips,
    count(is_live) FILTER (NOT is_known) AS unknown_trips
FROM (
    SELECT *, trip_id IN (SELECT trip_id FROM planned) AS is_known FROM live FULL JOIN planned USING (route_id, trip_id)
)
GROUP BY ALL
