-- uses: journey_request_outcomes, rank_journeys
SELECT request_id, status, coalesce(offers, 0)::INTEGER AS option_count, position, duration_min,
    reliability_score, fastest, explanation
FROM journey_request_outcomes
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY request_id) AS offers FROM rank_journeys QUALIFY rank = 1)
    USING (request_id)
