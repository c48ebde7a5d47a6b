-- uses: compact_stop_windows
WITH summed AS (
    SELECT route_id, window_start, window_end, count(*) AS stop_rows,
        coalesce(sum(update_count), 0)::BIGINT AS stop_updates
    FROM compact_stop_windows
    WHERE route_id IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
    GROUP BY ALL
)
SELECT route_id, window_start, window_end,
    CASE WHEN r.route_id IS NULL THEN 'no_route_row' WHEN stop_rows IS NULL THEN 'no_stop_rows' ELSE 'counts_differ' END
        AS problem,
    stop_rows, stop_updates, stop_count AS route_stops, update_count AS route_updates
FROM summed FULL JOIN stored_route_windows r USING (route_id, window_start, window_end)
WHERE (stop_rows = stop_count AND stop_updates = update_count) IS NOT TRUE
