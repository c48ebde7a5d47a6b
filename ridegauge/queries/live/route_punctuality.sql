-- uses: observed_arrival_delays
SELECT route_id, service_date, count(*) AS arrival_count, count(*) FILTER (delay_seconds < -60) AS early_count,
    count(*) FILTER (delay_seconds > 300) AS late_count,
    count(*) FILTER (delay_seconds BETWEEN -60 AND 300) / count(*) AS on_time_share,
    avg(delay_seconds) AS avg_delay_seconds, median(delay_seconds) AS median_delay_seconds
FROM observed_arrival_delays
GROUP BY ALL
