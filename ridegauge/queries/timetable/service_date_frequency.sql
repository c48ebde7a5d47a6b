-- uses: stage_stop_times
WITH running AS (
    SELECT service_id, day
    FROM calendars, generate_series(TIMESTAMP '2026-05-11', TIMESTAMP '2026-05-17', INTERVAL 1 DAY) AS days(day)
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = '1'
        AND regexp_full_match(start_date, '[0-9]{8}') AND regexp_full_match(end_date, '[0-9]{8}')
        AND day BETWEEN try_strptime(start_date, '%Y%m%d') AND try_strptime(end_date, '%Y%m%d')
), starts AS (
    SELECT trip_id, min(departure_seconds) AS start_seconds
    FROM (SELECT * FROM stage_stop_times QUALIFY stop_sequence = min(stop_sequence) OVER (PARTITION BY trip_id))
    GROUP BY ALL
), departures AS (
    SELECT DISTINCT trip_id, route_id, day + to_seconds(start_seconds) AS leaves_at
    FROM trips JOIN running USING (service_id) JOIN starts USING (trip_id)
    WHERE route_id IS NOT NULL AND start_seconds IS NOT NULL
)
SELECT route_id, date_trunc('hour', leaves_at) AS hour_start, count(*) AS trip_starts FROM departures GROUP BY ALL
