-- uses: build_reliability_marts
SELECT route_id, reliability_score,
    percent_rank() OVER (ORDER BY avg_stop_connectivity) AS connectivity_standing,
    percent_rank() OVER (ORDER BY avg_trips_per_hour) AS frequency_standing,
    percent_rank() OVER (ORDER BY min_trips_per_hour) AS minimum_standing,
    100 * (
        0.25 * connectivity_standing + 0.125 * frequency_standing + 0.125 * minimum_standing
        + 0.25 * (1 - coalesce(avg_transfer_risk, 0.5)) + 0.25 / (1 + coalesce(headway_variability_ratio, 1))
    ) AS normalized_score
FROM build_reliability_marts
