SELECT message_id, feed, received_at, coalesce(header.timestamp, 0) AS feed_timestamp,
    coalesce(len(entity), 0)::INTEGER AS entity_count
FROM feed_messages
QUALIFY feed_timestamp = 0 OR message_id = min(message_id) OVER (PARTITION BY feed, feed_timestamp)
