-- uses: station_calls, possible_rides, busiest_station
WITH RECURSIVE reached(station_id, rides) USING KEY (station_id) AS (
    SELECT station_id, 0 FROM busiest_station
    UNION ALL
    SELECT DISTINCT to_station, rides + 1
    FROM reached JOIN possible_rides ON from_station = station_id
    WHERE to_station NOT IN (SELECT station_id FROM recurring.reached)
)
SELECT station_id, rides FROM (SELECT DISTINCT station_id FROM station_calls) LEFT JOIN reached USING (station_id)
