-- uses: possible_rides, busiest_station
WITH RECURSIVE reached(station_id, arrived, ready) USING KEY (station_id) AS (
    SELECT station_id, 25200::BIGINT, 25200::BIGINT FROM busiest_station
    UNION ALL
    SELECT to_station, min(arrival_seconds), min(arrival_seconds) + 180
    FROM reached here
    JOIN possible_rides ON from_station = here.station_id
    LEFT JOIN recurring.reached there ON there.station_id = to_station
    WHERE departure_seconds BETWEEN here.ready AND arrival_seconds AND (arrival_seconds < there.arrived) IS NOT FALSE
    GROUP BY to_station
)
SELECT station_id, arrived AS arrival_seconds FROM reached
