-- uses: read_itineraries, score_itineraries
WITH timed AS (
    SELECT *, round_even(duration / 60, 0)::BIGINT AS duration_min,
        duration_min - min(duration_min) OVER (PARTITION BY request_id) AS extra_minutes,
        [[l.line, l."from", l."to"] FOR l IN legs] AS rides
    FROM read_itineraries JOIN score_itineraries USING (request_id, position)
), different AS (
    SELECT DISTINCT ON (request_id, rides) * FROM timed ORDER BY round(score, 6) DESC, position
)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, position)::INTEGER AS rank
FROM different
