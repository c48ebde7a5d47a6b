-- uses: router_answers
SELECT request_id, position, (itinerary ->> 'duration')::DOUBLE AS duration,
    (itinerary ->> 'transfers')::INTEGER AS transfers,
    [
        string_split(l ->> 'routeId', ':')[-1]
        FOR l IN json_extract(itinerary, '$.legs[*]') IF (l ->> 'routeId') IS NOT NULL
    ] AS route_ids,
    [
        {'line': l ->> 'routeShortName', 'mode': l ->> 'mode', 'from': l ->> '$.from.name', 'to': l ->> '$.to.name'}
        FOR l IN json_extract(itinerary, '$.legs[*]') IF (l ->> 'transitLeg') = 'true'
    ] AS legs
FROM (
    SELECT request_id, generate_subscripts(offered, 1)::INTEGER AS position, unnest(offered) AS itinerary
    FROM router_answers
    WHERE status = 'ok'
)
