-- uses: live_route_windows
SELECT * FROM live_route_windows
UNION ALL
SELECT * EXCLUDE (ingestion_time)
FROM stored_route_windows ANTI JOIN live_route_windows USING (route_id, window_start, window_end)
