SELECT
    from_stop_id, to_stop_id,
    try_cast(regexp_extract(transfer_type, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS transfer_type,
    try_cast(regexp_extract(min_transfer_time, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS min_transfer_time,
    from_route_id, to_route_id, from_trip_id, to_trip_id
FROM transfers
