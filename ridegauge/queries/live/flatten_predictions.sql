-- uses: stop_updates
SELECT * EXCLUDE (feed, arrival_delay, departure_delay, service_date) FROM stop_updates
