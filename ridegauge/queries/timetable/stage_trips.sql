SELECT
    route_id, service_id, trip_id, trip_headsign,
    try_cast(regexp_extract(direction_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS direction_id,
    block_id, shape_id, trip_short_name,
    try_cast(regexp_extract(wheelchair_accessible, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS wheelchair_accessible,
    peak_offpeak
FROM trips
