-- uses: station_calls
SELECT a.station_id AS from_station, b.station_id AS to_station, a.departure_seconds, b.arrival_seconds
FROM station_calls a JOIN station_calls b USING (feed_id, trip_id)
WHERE a.stop_sequence < b.stop_sequence
