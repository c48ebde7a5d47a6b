-- uses: window_risks
WITH shaky AS (FROM window_risks WHERE unstable),
openings AS (
    SELECT DISTINCT route_id, window_start AS episode_start
    FROM shaky w
    WHERE NOT EXISTS (
        FROM shaky e
        WHERE e.route_id = w.route_id AND e.window_start < w.window_start AND e.window_end >= w.window_start
    )
)
SELECT w.route_id, episode_start, max(window_end) AS episode_end, count(*) AS window_count, max(risk) AS peak_risk
FROM shaky w ASOF JOIN openings o ON o.route_id = w.route_id AND w.window_start >= o.episode_start
GROUP BY ALL
