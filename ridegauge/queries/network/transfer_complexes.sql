-- uses: stage_transfers
WITH RECURSIVE nodes AS (SELECT DISTINCT stop_id FROM stops WHERE stop_id IS NOT NULL),
links AS (
    SELECT DISTINCT unnest([one, other]) AS here, unnest([other, one]) AS there
    FROM (
        SELECT stop_id AS one, parent_station AS other FROM stops WHERE parent_station <> ''
        UNION SELECT from_stop_id, to_stop_id FROM stage_transfers WHERE transfer_type IS DISTINCT FROM 3
    )
    WHERE one IN (FROM nodes) AND other IN (FROM nodes)
), reachable(stop_id, member) AS (
    SELECT stop_id, stop_id FROM nodes
    UNION SELECT stop_id, there FROM reachable JOIN links ON here = member
)
SELECT stop_id, min(member) AS complex_id, count(*) AS complex_size FROM reachable GROUP BY ALL
