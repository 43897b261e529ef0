-- Every element of provider 2's good replies.
WITH replies AS (
    SELECT 'teams' AS entity, * FROM team_replies
    UNION
    SELECT 'standings', * FROM standing_replies
), elements AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS e,
           generate_subscripts(json_extract(body, '$[*]'), 1)::INT AS element_index
    FROM replies r
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
)
SELECT entity, reply_id, element_index,
       CASE json_type(e)
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'number'
           WHEN 'UBIGINT' THEN 'number'
           WHEN 'DOUBLE' THEN 'number'
           ELSE lower(json_type(e))
       END AS json_type
FROM elements
