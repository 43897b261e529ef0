-- The named players in each league's newest good reply.
WITH replies AS (
    SELECT * FROM team_replies
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, reply_id DESC) = 1
), elements AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS e,
           generate_subscripts(json_extract(body, '$[*]'), 1)::INT AS element_index
    FROM replies r
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
), players AS (
    SELECT *, unnest(json_extract(e, '$.players[*]')) AS player,
           generate_subscripts(json_extract(e, '$.players[*]'), 1)::INT AS player_index
    FROM elements
)
SELECT league_id, element_index AS team_index, player_index,
       if(json_type(e, 'team_key') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), e ->> 'team_key', NULL) AS team_id,
       player ->> 'name' AS player_name
FROM players
WHERE json_type(player, 'name') = 'VARCHAR' AND player_name <> ''
