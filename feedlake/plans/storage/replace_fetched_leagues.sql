-- The raw standings after replacing the leagues whose newest reply has standings.
WITH replies AS (
    SELECT * FROM standing_replies
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, reply_id DESC) = 1
), elements AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS e,
           generate_subscripts(json_extract(body, '$[*]'), 1)::INT AS element_index
    FROM replies r
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
), records AS (
    SELECT *, list_transform(
        ['team_id', 'overall_league_position'],
        lambda k: CASE json_type(e, k)
            WHEN 'NULL' THEN 'None'
            WHEN 'BOOLEAN' THEN if((e ->> k) = 'true', 'True', 'False')
            ELSE coalesce(e ->> k, '')
        END
    ) AS v
    FROM elements
    WHERE json_type(e) = 'OBJECT'
), fetched AS (
    SELECT league_id::VARCHAR AS league_id, v[1] AS team_id, v[2] AS overall_league_position FROM records
)
SELECT *, true AS refreshed FROM fetched
UNION ALL
SELECT *, false FROM raw_standings ANTI JOIN fetched USING (league_id)
