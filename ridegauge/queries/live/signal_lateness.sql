-- uses: linked_predictions
SELECT *, max(feed_timestamp) OVER earlier_messages - (floor(feed_timestamp / 120)::BIGINT + 1) * 120 AS lateness
FROM linked_predictions
WINDOW earlier_messages AS (ORDER BY message_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
