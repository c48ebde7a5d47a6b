-- uses: transfer_events
WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY route_id) AS stations
    FROM (SELECT DISTINCT route_id, station_id FROM transfer_events WHERE station_id IS NOT NULL)
)
SELECT a.route_id, b.route_id AS other_route_id, count(*) AS shared_stations,
    count(*) / (a.stations + b.stations - count(*)) AS similarity
FROM served a JOIN served b USING (station_id)
WHERE a.route_id < b.route_id
GROUP BY a.route_id, b.route_id, a.stations, b.stations
HAVING similarity >= 0.5
