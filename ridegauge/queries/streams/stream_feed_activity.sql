SELECT feed, to_timestamp(floor(epoch(received_at) / 120) * 120) AS window_start,
    to_timestamp(floor(epoch(received_at) / 120) * 120 + 120) AS window_end,
    count(*) AS message_count, sum(coalesce(len(entity), 0))::BIGINT AS entity_count,
    max(floor(epoch(received_at))::BIGINT - nullif(header.timestamp, 0)) AS max_lag_seconds
FROM feed_messages
GROUP BY ALL
