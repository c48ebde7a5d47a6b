-- uses: served_stops
WITH ends AS (
    SELECT request_id, 'from' AS side, nullif(from_place, '') AS place, from_lat AS lat, from_lon AS lon
    FROM journey_requests
    UNION ALL SELECT request_id, 'to', nullif(to_place, ''), to_lat, to_lon FROM journey_requests
), candidates AS (
    SELECT request_id, side, stop_id, served_stops.lat, served_stops.lon
    FROM ends JOIN stops ON lower(trim(place, ' ')) = lower(trim(stop_name, ' ')) JOIN served_stops USING (stop_id)
    WHERE served_stops.lat IS NOT NULL
    UNION ALL SELECT request_id, side, NULL, radians(lat), radians(lon)
    FROM ends
    WHERE place IS NULL AND abs(lat) <= 90 AND abs(lon) <= 180
), closest AS (
    SELECT DISTINCT ON (request_id) request_id, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id
    FROM candidates a JOIN candidates b USING (request_id)
    WHERE a.side = 'from' AND b.side = 'to'
    ORDER BY round(2 * 6371000 * asin(least(1, sqrt(
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
    )))), from_stop_id, to_stop_id
), unknown AS (
    SELECT request_id, min(side) AS side
    FROM ends ANTI JOIN candidates USING (request_id, side)
    WHERE place IS NOT NULL
    GROUP BY ALL
)
SELECT request_id,
    CASE
        WHEN side = 'from' THEN 'unknown_origin'
        WHEN side = 'to' THEN 'unknown_destination'
        WHEN closest.request_id IS NULL THEN 'bad_request'
        ELSE 'ok'
    END AS status,
    from_stop_id, to_stop_id
FROM journey_requests LEFT JOIN closest USING (request_id) LEFT JOIN unknown USING (request_id)
