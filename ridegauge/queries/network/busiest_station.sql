-- uses: station_calls
SELECT station_id FROM station_calls GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1
