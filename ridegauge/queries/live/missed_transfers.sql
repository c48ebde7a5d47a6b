-- uses: transfer_cases
SELECT route_id, risk_percent, count(*) AS case_count, count(*) FILTER (missed) AS missed_count,
    avg(missed::INTEGER) AS missed_share
FROM transfer_cases
GROUP BY ALL
