-- The table entries of every season reply.
WITH replies AS (
    SELECT DISTINCT * FROM season_replies
), items AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$.response[*]')) AS item,
           generate_subscripts(json_extract(body, '$.response[*]'), 1)::INT AS element_index
    FROM replies r
    WHERE status = 200 AND json_valid(body)
), entries AS (
    SELECT *, unnest(json_extract(item, '$.table[*]')) AS e FROM items
), records AS (
    SELECT *, if(json_type(e, '$.team.name') = 'VARCHAR', e ->> '$.team.name', NULL) AS team_name, list_transform(
        [e -> 'rank', e -> '$.team.id', e -> 'points', e -> 'goals_diff', item -> 'season', item -> 'league_id'],
        lambda x: if(regexp_full_match(x ->> '$', '[+-]?[0-9]+'), try_cast(x ->> '$' AS BIGINT), NULL)
    ) AS n
    FROM entries
    WHERE json_type(e) = 'OBJECT'
)
SELECT reply_id, n[1] AS rank, n[2] AS team_id, team_name, n[3] AS points, n[4] AS goals_diff,
       n[5] AS season, n[6] AS league_id
FROM records
