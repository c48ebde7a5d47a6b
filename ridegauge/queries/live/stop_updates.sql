WITH entities AS (
    SELECT message_id, feed, coalesce(header.timestamp, 0) AS feed_timestamp,
        generate_subscripts(entity, 1)::INTEGER AS entity_no, unnest(entity).trip_update AS trip_update
    FROM feed_messages
), updates AS (
    SELECT message_id, feed, feed_timestamp, entity_no, trip_update.trip AS trip,
        generate_subscripts(trip_update.stop_time_update, 1)::INTEGER AS update_no,
        unnest(trip_update.stop_time_update) AS stop
    FROM entities
)
SELECT message_id, entity_no, update_no, trip.trip_id, trip.route_id, stop.stop_id,
    coalesce(stop.arrival.time, 0) AS arrival_time, feed_timestamp, trip.start_date, feed,
    stop.arrival.delay AS arrival_delay, stop.departure.delay AS departure_delay,
    if(regexp_full_match(trip.start_date, '[0-9]{8}'), try_strptime(trip.start_date, '%Y%m%d'), NULL)::DATE
        AS service_date
FROM updates
WHERE trip.trip_id <> '' AND trip.route_id <> '' AND stop.stop_id <> '' AND stop.arrival IS NOT NULL
