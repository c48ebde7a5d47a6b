-- uses: read_itineraries
SELECT request_id, position, generate_subscripts(route_ids, 1)::INTEGER AS route_no, unnest(route_ids) AS route_id
FROM read_itineraries
