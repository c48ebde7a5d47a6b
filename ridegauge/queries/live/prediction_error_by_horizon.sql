-- uses: prediction_errors
SELECT route_id,
    CASE WHEN horizon < 120 THEN 0 WHEN horizon < 300 THEN 120 WHEN horizon < 600 THEN 300 ELSE 600 END
        AS horizon_from_seconds,
    count(*) AS prediction_count, avg(error_seconds) AS mean_error_seconds,
    avg(abs(error_seconds)) AS mean_abs_error_seconds
FROM prediction_errors
GROUP BY ALL
