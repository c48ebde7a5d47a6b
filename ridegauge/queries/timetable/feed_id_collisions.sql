SELECT kind, id, count(DISTINCT feed_id) AS feed_count, list_sort(list(DISTINCT feed_id)) AS feed_ids,
    count(*) AS row_count
FROM (
    SELECT 'route' AS kind, route_id AS id, feed_id FROM trips
    UNION ALL SELECT 'trip', trip_id, feed_id FROM trips
    UNION ALL SELECT 'stop', stop_id, feed_id FROM stops
)
WHERE id IS NOT NULL
GROUP BY ALL
HAVING feed_count > 1
