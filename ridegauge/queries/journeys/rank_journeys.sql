-- uses: ranked_itineraries
SELECT request_id, rank, position, rank = 1 AS recommended, extra_minutes = 0 AS fastest, duration_min, transfers,
    round_even(score, 2) AS reliability_score, explanation, legs
FROM ranked_itineraries
