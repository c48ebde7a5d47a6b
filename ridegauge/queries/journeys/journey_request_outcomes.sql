-- uses: router_answers
SELECT request_id, status, if(status IN ('ok', 'malformed'), len(offered), 0)::INTEGER AS itinerary_count
FROM router_answers
