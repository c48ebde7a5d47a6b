-- uses: signal_lateness
SELECT feed, count(*) AS signal_count, count(*) FILTER (lateness >= 0) AS late_count,
    count(*) FILTER (lateness >= 120) AS late_over_120_count,
    max(lateness) FILTER (lateness >= 0) AS max_lateness_seconds
FROM signal_lateness
GROUP BY ALL
