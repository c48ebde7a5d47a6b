WITH cells AS (
    SELECT 'stop_times' AS table_name, column_name, cell FROM stop_times UNPIVOT (
        cell FOR column_name IN (arrival_time, departure_time, stop_sequence, pickup_type, drop_off_type, timepoint)
    )
    UNION ALL
    SELECT 'trips', column_name, cell
    FROM trips UNPIVOT (cell FOR column_name IN (direction_id, wheelchair_accessible))
    UNION ALL
    SELECT 'stops', column_name, cell
    FROM stops UNPIVOT (cell FOR column_name IN (stop_lat, stop_lon, location_type, wheelchair_boarding))
    UNION ALL
    SELECT 'transfers', column_name, cell
    FROM transfers UNPIVOT (cell FOR column_name IN (transfer_type, min_transfer_time))
)
SELECT table_name, column_name, cell AS bad_value, count(*) AS row_count
FROM cells
WHERE cell <> '' AND CASE
    WHEN column_name IN ('stop_lat', 'stop_lon')
        THEN NOT regexp_full_match(cell, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    WHEN column_name IN ('arrival_time', 'departure_time')
        THEN len([
            piece FOR piece IN string_split(cell, ':')[1:3]
            IF piece <> '' AND try_cast(regexp_extract(piece, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL
        ]) > 0
    ELSE try_cast(regexp_extract(cell, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL
END
GROUP BY ALL
