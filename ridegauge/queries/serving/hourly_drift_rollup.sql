WITH used AS (
    SELECT unnest([route_id, NULL]) AS route_id, date_trunc('hour', window_start) AS hour_start, update_count AS n,
        avg_abs_prediction_drift_seconds AS mean, stddev_prediction_drift_seconds AS deviation
    FROM stored_route_windows
    WHERE n > 0 AND mean IS NOT NULL AND deviation IS NOT NULL
), centred AS (
    SELECT *, sum(n * mean) OVER pool / sum(n) OVER pool AS pooled
    FROM used
    WINDOW pool AS (PARTITION BY route_id, hour_start)
)
SELECT route_id, hour_start, min(pooled) AS avg_abs_prediction_drift_seconds,
    sqrt(sum(n * (deviation ** 2 + (mean - pooled) ** 2)) / sum(n)) AS stddev_prediction_drift_seconds,
    sum(n)::BIGINT AS update_count, count(*) AS window_count
FROM centred
GROUP BY ALL
