-- The keys and JSON types that provider 2 has sent.
WITH replies AS (
    SELECT 'teams' AS entity, * FROM team_replies
    UNION
    SELECT 'standings', * FROM standing_replies
), elements AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS e,
           generate_subscripts(json_extract(body, '$[*]'), 1)::INT AS element_index
    FROM replies r
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
), fields AS (
    SELECT *, unnest(json_keys(e)) AS field_name, unnest(json_extract(e, '$.*')) AS x
    FROM elements
    WHERE json_type(e) = 'OBJECT'
)
SELECT entity, field_name,
       CASE json_type(x)
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'number'
           WHEN 'UBIGINT' THEN 'number'
           WHEN 'DOUBLE' THEN 'number'
           ELSE lower(json_type(x))
       END AS json_type,
       count(*) AS elements, count(DISTINCT reply_id) AS replies,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields
GROUP BY ALL
