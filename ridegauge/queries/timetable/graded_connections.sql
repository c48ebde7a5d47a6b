-- uses: transfer_events, stage_transfers
WITH next_departures AS (
    SELECT a.trip_id AS from_trip_id, a.stop_id AS from_stop_id, d.route_id AS to_route_id, d.stop_id AS to_stop_id,
        unnest(min({
            wait_seconds: d.departure_seconds - a.arrival_seconds,
            to_trip_id: d.trip_id,
            route_id: a.route_id,
            station_id: a.station_id
        }))
    FROM transfer_events a JOIN transfer_events d USING (station_id)
    WHERE d.departure_seconds BETWEEN a.arrival_seconds + 1 AND a.arrival_seconds + 900 AND a.route_id <> d.route_id
    GROUP BY a.trip_id, a.stop_id, a.arrival_seconds, d.route_id, d.stop_id
)
SELECT n.*, coalesce(min_transfer_time, 180) AS required_seconds, wait_seconds - required_seconds AS slack_seconds,
    CASE WHEN slack_seconds < 0 THEN 90 WHEN slack_seconds < 120 THEN 70 WHEN slack_seconds < 300 THEN 40 ELSE 10 END
        AS risk_percent
FROM next_departures n LEFT JOIN stage_transfers USING (from_stop_id, to_stop_id)
WHERE transfer_type IS DISTINCT FROM 3
