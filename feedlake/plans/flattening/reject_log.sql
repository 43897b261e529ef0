-- Provider 2's unusable replies and dropped elements.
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
SELECT entity, reply_id, 0 AS element_index, league_id, fetched_at,
       CASE
           WHEN status IS NULL THEN 'request_failed'
           WHEN status <> 200 THEN 'http_error'
           WHEN try(json_type(body)) IS NULL THEN 'malformed_json'
           ELSE 'not_array'
       END AS reason
FROM replies
WHERE (status = 200 AND try(json_type(body)) = 'ARRAY') IS NOT TRUE
UNION ALL
SELECT entity, reply_id, element_index, league_id, fetched_at, if(json_type(e) = 'NULL', 'null_element', 'not_object')
FROM elements
WHERE json_type(e) <> 'OBJECT'
