-- uses: flatten_predictions
WITH marked AS (
    SELECT *, feed_timestamp - lag(feed_timestamp) OVER (PARTITION BY trip_id ORDER BY feed_timestamp) > 600 AS is_back
    FROM flatten_predictions
    WHERE feed_timestamp <> 0
), numbered AS (
    SELECT *, count(*) FILTER (is_back) OVER (PARTITION BY trip_id ORDER BY feed_timestamp) AS session_no FROM marked
)
SELECT trip_id, to_timestamp(min(feed_timestamp)) AS first_seen, to_timestamp(max(feed_timestamp)) AS last_seen,
    count(*) AS prediction_count, count(DISTINCT stop_id) AS stop_count, count(DISTINCT route_id) AS route_count
FROM numbered
GROUP BY trip_id, session_no
