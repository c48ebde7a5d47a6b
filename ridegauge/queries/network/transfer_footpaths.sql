-- uses: served_stops, stage_transfers
WITH rules AS (
    SELECT from_stop_id, to_stop_id, {
        'forbidden': bool_or(transfer_type IS NOT DISTINCT FROM 3),
        'seconds': max(min_transfer_time) FILTER (min_transfer_time >= 0)
    } AS rule
    FROM stage_transfers
    WHERE concat(from_route_id, to_route_id, from_trip_id, to_trip_id) = ''
    GROUP BY from_stop_id, to_stop_id
), pairs AS (
    SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, a.station_id = b.station_id AS same_station,
        coalesce(by_stops.rule, by_stations.rule) AS rule,
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2 AS haversine,
        2 * 6371000 * asin(sqrt(if(haversine > 1, 1, haversine))) AS metres
    FROM served_stops a CROSS JOIN served_stops b
    LEFT JOIN rules by_stops ON by_stops.from_stop_id = a.stop_id AND by_stops.to_stop_id = b.stop_id
    LEFT JOIN rules by_stations ON by_stations.from_stop_id = a.station_id AND by_stations.to_stop_id = b.station_id
)
SELECT from_stop_id, to_stop_id, coalesce(rule.seconds, greatest(180, round(metres / 1.33)))::BIGINT AS change_seconds
FROM pairs
WHERE (same_station OR metres <= 300 OR rule IS NOT NULL) AND rule.forbidden IS NOT TRUE
