WITH days AS (
    SELECT day::DATE AS service_date
    FROM generate_series(TIMESTAMP '2026-05-10', TIMESTAMP '2026-05-16', INTERVAL 1 DAY) AS days(day)
), exceptions AS (
    SELECT service_id, service_date, exception_type
    FROM calendar_dates JOIN days ON date = strftime(service_date, '%Y%m%d')
), running AS (
    SELECT service_id, service_date
    FROM calendars, days
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = '1'
        AND regexp_full_match(start_date, '[0-9]{8}') AND regexp_full_match(end_date, '[0-9]{8}')
        AND service_date BETWEEN try_strptime(start_date, '%Y%m%d') AND try_strptime(end_date, '%Y%m%d')
    UNION SELECT service_id, service_date FROM exceptions WHERE exception_type = '1'
    EXCEPT SELECT service_id, service_date FROM exceptions WHERE exception_type = '2'
), dated AS (
    SELECT feed_id, trip_id, service_date, min(route_id) AS route_id
    FROM trips JOIN running USING (service_id)
    WHERE trip_id IS NOT NULL AND trips.route_id IS NOT NULL
    GROUP BY ALL
), names AS (
    SELECT feed_id, route_id, min(nullif(route_short_name, '')) AS line,
        min(try_cast(regexp_extract(route_type, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)) AS code
    FROM routes
    GROUP BY ALL
)
SELECT feed_id, trip_id, service_date, route_id, line,
    CASE
        WHEN code BETWEEN 0 AND 4 THEN ['TRAM', 'SUBWAY', 'RAIL', 'BUS', 'FERRY'][code + 1]
        WHEN code IS NOT NULL THEN 'OTHER'
    END AS mode
FROM dated LEFT JOIN names USING (feed_id, route_id)
