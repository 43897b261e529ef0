-- The raw standings after merging each league's last good reply.
WITH replies AS (
    SELECT * FROM standing_replies
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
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
), staged AS (
    SELECT v[1] AS league_id, v[2] AS team_id, min(v[3]) AS overall_league_position
    FROM records
    WHERE v[1] NOT IN ('', 'None') AND v[2] NOT IN ('', 'None')
    GROUP BY v[1], v[2]
    HAVING count(DISTINCT v[3]) = 1
)
SELECT *, 'kept' AS action FROM raw_standings ANTI JOIN staged USING (league_id, team_id)
UNION ALL
SELECT *, 'updated' FROM staged SEMI JOIN raw_standings USING (league_id, team_id)
UNION ALL
SELECT *, 'inserted' FROM staged ANTI JOIN raw_standings USING (league_id, team_id)
