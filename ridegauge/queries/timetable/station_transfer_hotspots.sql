-- uses: transfer_risk
SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY too_tight_count DESC, route_id, to_route_id)::INTEGER
    AS station_rank
FROM (
    SELECT station_id, route_id, to_route_id, count(*) AS transfer_count,
        count(*) FILTER (slack_minutes < 0) AS too_tight_count,
        avg(risk_score) AS avg_transfer_risk, avg(buffer_minutes) AS avg_buffer_minutes
    FROM transfer_risk
    GROUP BY ALL
)
