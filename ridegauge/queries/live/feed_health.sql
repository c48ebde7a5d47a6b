WITH polls AS (
    SELECT feed, received_at::DATE AS day, message_id, epoch_us(received_at) AS received,
        nullif(header.timestamp, 0) AS stamp, coalesce(len(entity), 0) AS entities
    FROM feed_messages
), judged AS (
    SELECT *,
        row_number() OVER (PARTITION BY feed, day, stamp ORDER BY message_id) > 1 AS seen,
        stamp < max(stamp) OVER (PARTITION BY feed, day ORDER BY message_id) AS behind,
        received - lag(received) OVER (PARTITION BY feed, day ORDER BY received) AS gap
    FROM polls
)
SELECT feed, day, count(*) AS message_count, count(*) FILTER (entities = 0) AS empty_count,
    count(*) FILTER (stamp IS NULL) AS unstamped_count, count(stamp) FILTER (seen) AS repeated_count,
    count(*) FILTER (behind) AS out_of_order_count, avg(received - stamp * 1e6) / 1e6 AS avg_lag_seconds,
    max(gap) / 1e6 AS max_gap_seconds
FROM judged
GROUP BY ALL
