-- Each team's most recently fetched record.
WITH elements AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS e,
           generate_subscripts(json_extract(body, '$[*]'), 1)::INT AS element_index
    FROM team_replies r
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
), records AS (
    SELECT *, list_transform(
        ['team_key', 'team_name', 'team_country', 'team_founded'],
        lambda k: CASE json_type(e, k)
            WHEN 'NULL' THEN 'None'
            WHEN 'BOOLEAN' THEN if((e ->> k) = 'true', 'True', 'False')
            ELSE coalesce(e ->> k, '')
        END
    ) AS v
    FROM elements
    WHERE json_type(e) = 'OBJECT'
)
SELECT v[1] AS team_id, v[2] AS team_name, v[3] AS team_country, v[4] AS team_founded, reply_id, fetched_at
FROM records
WHERE v[1] NOT IN ('', 'None')
QUALIFY row_number() OVER (PARTITION BY v[1] ORDER BY fetched_at DESC, reply_id DESC, element_index DESC) = 1
