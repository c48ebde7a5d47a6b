SELECT route_id, count(*) AS trips FROM trips GROUP BY ALL ORDER BY 2 DESC, route_id NULLS LAST LIMIT 50
