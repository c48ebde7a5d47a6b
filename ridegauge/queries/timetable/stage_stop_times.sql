-- uses: typed_calls
SELECT * EXCLUDE (feed_id) FROM typed_calls
