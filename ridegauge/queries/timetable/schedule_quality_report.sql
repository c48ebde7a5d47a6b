-- uses: typed_calls
SELECT feed_id, rule, count(*) AS violations
FROM (
    SELECT feed_id, 'unknown_trip' AS rule FROM typed_calls ANTI JOIN trips USING (trip_id)
    UNION ALL
    SELECT feed_id, 'unknown_stop' FROM typed_calls ANTI JOIN stops USING (stop_id)
    UNION ALL
    SELECT feed_id, 'bad_time' FROM typed_calls WHERE arrival_seconds IS NULL OR departure_seconds IS NULL
    UNION ALL
    SELECT feed_id, 'departs_before_arrival' FROM typed_calls WHERE departure_seconds < arrival_seconds
    UNION ALL
    SELECT feed_id, 'repeated_sequence' FROM typed_calls
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY feed_id, trip_id, stop_sequence) > 1
    UNION ALL
    SELECT feed_id, 'runs_backwards' FROM typed_calls c
    WHERE EXISTS (
        FROM typed_calls earlier
        WHERE earlier.feed_id = c.feed_id AND earlier.trip_id = c.trip_id
            AND earlier.stop_sequence < c.stop_sequence AND earlier.departure_seconds > c.arrival_seconds
    )
    UNION ALL
    SELECT feed_id, 'no_route' FROM trips WHERE route_id IS NULL OR route_id = ''
    UNION ALL
    SELECT feed_id, 'no_stop_times' FROM trips ANTI JOIN stop_times USING (trip_id)
    UNION ALL
    SELECT s.feed_id, 'unknown_parent' FROM stops s ANTI JOIN stops p ON p.stop_id = s.parent_station
    WHERE s.parent_station <> ''
    UNION ALL
    SELECT feed_id, 'unknown_transfer_stop' FROM transfers
    WHERE NOT EXISTS (FROM stops WHERE stop_id = from_stop_id) OR NOT EXISTS (FROM stops WHERE stop_id = to_stop_id)
)
GROUP BY ALL
