WITH parsed AS (
    SELECT *, if(json_valid(response), response, NULL)::JSON AS answer FROM journey_requests
), typed AS (
    SELECT *, json_extract(answer, '$.plan.itineraries[*]') AS offered,
        json_extract(answer, '$.plan.itineraries[*].legs[*]') AS all_legs
    FROM parsed
)
SELECT request_id, requested_at, offered, CASE
    WHEN from_lat + from_lon + to_lat + to_lon IS NULL THEN 'bad_request'
    WHEN json_type(answer) IS DISTINCT FROM 'OBJECT'
        OR json_type(answer, '$.plan') NOT IN ('OBJECT', 'NULL')
        OR json_type(answer, '$.plan.itineraries') NOT IN ('ARRAY', 'NULL')
        OR list_bool_or([
            json_type(i) NOT IN ('OBJECT', 'NULL')
            OR json_type(i, '$.duration') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
            OR json_type(i, '$.transfers') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
            OR json_type(i, '$.legs') NOT IN ('ARRAY', 'NULL')
            FOR i IN offered
        ])
        OR list_bool_or([
            NOT list_has_all(['OBJECT', 'NULL'], json_type(l, ['$', '$.from', '$.to']))
            OR json_type(l, '$.transitLeg') NOT IN ('BOOLEAN', 'NULL')
            OR NOT list_has_all(
                ['VARCHAR', 'NULL'],
                json_type(l, ['$.mode', '$.routeId', '$.routeShortName', '$.from.name', '$.to.name'])
            )
            FOR l IN all_legs
        ]) THEN 'router_error'
    WHEN len(offered) = 0 THEN 'no_routes'
    WHEN list_bool_or([(i ->> 'legs') || (i ->> 'duration') || (i ->> 'transfers') IS NULL FOR i IN offered])
        OR list_bool_or([
            (l ->> 'transitLeg') = 'true' AND (l ->> '$.from.name') || (l ->> '$.to.name') IS NULL FOR l IN all_legs
        ]) THEN 'malformed'
    ELSE 'ok'
END AS status
FROM typed
