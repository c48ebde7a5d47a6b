-- uses: read_itineraries, requested_rides, route_explanations, latest_route_risk
WITH valued AS (
    SELECT request_id, position, route_no, coalesce(reliability_score, 0) * (1 - 0.2 * coalesce(risk, 0)) AS worth,
        concat_ws(', ',
            if(reliability_score IS NULL, route_id || ': no static data: assumed unreliable', NULL),
            route_id || ': ' || nullif(s.explanation, ''),
            route_id || ': ' || l.explanation
        ) AS notes
    FROM requested_rides LEFT JOIN route_explanations s USING (route_id) LEFT JOIN latest_route_risk l USING (route_id)
)
SELECT request_id, position, coalesce(avg(worth), 0) AS score,
    string_agg(nullif(notes, ''), ', ' ORDER BY route_no) AS explanation
FROM read_itineraries LEFT JOIN valued USING (request_id, position)
GROUP BY ALL
