-- uses: requested_rides, window_risks
SELECT request_id, position, route_no, r.route_id, window_end, risk
FROM requested_rides r
JOIN journey_requests USING (request_id)
LEFT JOIN window_risks w
    ON w.route_id = r.route_id AND window_end BETWEEN requested_at - INTERVAL 24 HOURS AND requested_at
QUALIFY row_number() OVER (PARTITION BY request_id, position, route_no ORDER BY window_end DESC, window_start DESC) = 1
