-- The standings in each tracked league's newest reply.
WITH replies AS (
    SELECT * FROM standing_replies
    WHERE league_id IN (SELECT league_id FROM league_requests)
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, reply_id DESC) = 1
), elements AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS e,
           generate_subscripts(json_extract(body, '$[*]'), 1)::INT AS element_index
    FROM replies r
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
), records AS (
    SELECT *, list_transform(
        ['league_id', 'team_id', 'overall_league_position'],
        lambda k: CASE json_type(e, k)
            WHEN 'NULL' THEN 'None'
            WHEN 'BOOLEAN' THEN if((e ->> k) = 'true', 'True', 'False')
            ELSE coalesce(e ->> k, '')
        END
    ) AS v
    FROM elements
    WHERE json_type(e) = 'OBJECT'
)
SELECT league_id AS requested_league_id, reply_id, element_index,
       v[1] AS league_id, v[2] AS team_id, v[3] AS overall_league_position
FROM records
