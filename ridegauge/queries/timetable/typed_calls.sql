SELECT
    trip_id, arrival_time, departure_time,
    3600::BIGINT * arrival_hour + 60::BIGINT * arrival_minute + arrival_second AS arrival_seconds,
    3600::BIGINT * departure_hour + 60::BIGINT * departure_minute + departure_second AS departure_seconds,
    arrival_hour, departure_hour, stop_id,
    try_cast(regexp_extract(stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS stop_sequence,
    try_cast(regexp_extract(pickup_type, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS pickup_type,
    try_cast(regexp_extract(drop_off_type, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS drop_off_type,
    try_cast(regexp_extract(timepoint, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS timepoint,
    track, note_id, feed_id
FROM (
    SELECT *,
        try_cast(regexp_extract(split_part(arrival_time, ':', 1), '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
            AS arrival_hour,
        try_cast(regexp_extract(split_part(arrival_time, ':', 2), '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
            AS arrival_minute,
        try_cast(regexp_extract(split_part(arrival_time, ':', 3), '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
            AS arrival_second,
        try_cast(regexp_extract(split_part(departure_time, ':', 1), '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
            AS departure_hour,
        try_cast(regexp_extract(split_part(departure_time, ':', 2), '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
            AS departure_minute,
        try_cast(regexp_extract(split_part(departure_time, ':', 3), '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
            AS departure_second
    FROM stop_times
)
