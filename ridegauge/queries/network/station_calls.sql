-- uses: typed_calls
SELECT feed_id, trip_id, stop_sequence, coalesce(parent, stop_id) AS station_id, arrival_seconds, departure_seconds
FROM typed_calls
LEFT JOIN (SELECT stop_id, min(nullif(parent_station, '')) AS parent FROM stops GROUP BY ALL) USING (stop_id)
WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
