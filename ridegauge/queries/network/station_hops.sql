-- uses: station_calls
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY feed_id, trip_id ORDER BY stop_sequence) AS step FROM station_calls
)
SELECT a.station_id, b.station_id AS target, count(DISTINCT (feed_id, trip_id)) AS trips
FROM numbered a JOIN numbered b USING (feed_id, trip_id)
WHERE b.step = a.step + 1 AND a.station_id <> b.station_id
GROUP BY ALL
