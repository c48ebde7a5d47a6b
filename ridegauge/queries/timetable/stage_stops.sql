SELECT
    stop_id, stop_name, stop_desc,
    try_cast(regexp_extract(stop_lat, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)
        AS stop_lat,
    try_cast(regexp_extract(stop_lon, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)
        AS stop_lon,
    zone_id, stop_url,
    try_cast(regexp_extract(location_type, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS location_type,
    parent_station, stop_code,
    try_cast(regexp_extract(wheelchair_boarding, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS wheelchair_boarding
FROM stops
