-- The JSON type of every stored body.
WITH replies AS (
    SELECT 'league_replies' AS source, reply_id, status, try(json_type(body)) AS kind FROM league_replies
    UNION
    SELECT 'season_replies' AS source, reply_id, status, try(json_type(body)) AS kind FROM season_replies
    UNION
    SELECT 'team_replies' AS source, reply_id, status, try(json_type(body)) AS kind FROM team_replies
    UNION
    SELECT 'standing_replies' AS source, reply_id, status, try(json_type(body)) AS kind FROM standing_replies
)
SELECT source, reply_id, status,
       CASE kind
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'number'
           WHEN 'UBIGINT' THEN 'number'
           WHEN 'DOUBLE' THEN 'number'
           ELSE lower(kind)
       END AS json_type
FROM replies
