-- uses: stage_stops
WITH located AS (
    SELECT DISTINCT ON (stop_id) stop_id, radians(stop_lat) AS lat, radians(stop_lon) AS lon,
        if(parent_station <> '', parent_station, stop_id) AS station_id
    FROM stage_stops
    WHERE stop_id IS NOT NULL AND coalesce(location_type, 0) = 0 AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
    ORDER BY stop_lat, stop_lon, station_id
)
SELECT a.stop_id, b.stop_id AS other_stop_id,
    2 * 6371000 * asin(least(1, sqrt(
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
    ))) AS distance_m
FROM located a JOIN located b ON a.stop_id < b.stop_id
WHERE a.station_id <> b.station_id AND distance_m <= 300
