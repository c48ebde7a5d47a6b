-- uses: stage_stops
SELECT stop_id, coalesce(parent, stop_id) AS station_id, lat, lon
FROM (SELECT DISTINCT stop_id FROM stop_times WHERE stop_id IS NOT NULL)
LEFT JOIN (SELECT stop_id, min(nullif(parent_station, '')) AS parent FROM stops GROUP BY ALL) USING (stop_id)
LEFT JOIN (
    SELECT DISTINCT ON (stop_id) stop_id, radians(stop_lat) AS lat, radians(stop_lon) AS lon
    FROM stage_stops
    WHERE coalesce(location_type, 0) = 0 AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
    ORDER BY stop_lat, stop_lon
) USING (stop_id)
