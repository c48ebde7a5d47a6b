WITH ends AS (
    SELECT table_name, window_end, coalesce(window_end < TIMESTAMPTZ '2026-05-11 08:00:00+00', false) AS expired
    FROM (
        SELECT 'stored_stop_windows' AS table_name, window_end FROM stored_stop_windows
        UNION ALL SELECT 'stored_route_windows', window_end FROM stored_route_windows
    )
)
SELECT table_name, count(*) FILTER (expired) AS deleted_rows, count(*) FILTER (NOT expired) AS kept_rows,
    min(window_end) FILTER (NOT expired) AS oldest_window_end
FROM (VALUES ('stored_stop_windows'), ('stored_route_windows')) AS listed(table_name) LEFT JOIN ends USING (table_name)
GROUP BY ALL
