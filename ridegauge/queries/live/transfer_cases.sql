-- uses: graded_connections, observed_arrival_delays
SELECT c.*, a.service_date, slack_seconds + d.delay_seconds - a.delay_seconds < 0 AS missed
FROM graded_connections c
JOIN observed_arrival_delays a ON a.trip_id = from_trip_id AND a.stop_id = from_stop_id
JOIN observed_arrival_delays d ON d.trip_id = to_trip_id AND d.stop_id = to_stop_id AND d.service_date = a.service_date
