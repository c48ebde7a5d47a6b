-- uses: ranked_itineraries, requested_rides, build_reliability_marts
WITH unscored AS (
    SELECT DISTINCT request_id, position, true AS lacks_score
    FROM requested_rides ANTI JOIN build_reliability_marts USING (route_id)
)
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS request_count,
    count(*) FILTER (extra_minutes = 0) AS fastest_count, avg(extra_minutes) AS avg_extra_minutes,
    max(extra_minutes) AS max_extra_minutes, count(lacks_score) AS unscored_count
FROM ranked_itineraries JOIN journey_requests USING (request_id) LEFT JOIN unscored USING (request_id, position)
WHERE rank = 1
GROUP BY ALL
