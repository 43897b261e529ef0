-- The 2022 table of every exact search match.
WITH searches AS (
    SELECT * FROM league_replies SEMI JOIN league_requests USING (league_name, country_name)
    QUALIFY row_number() OVER (PARTITION BY league_name, country_name ORDER BY fetched_at DESC, reply_id DESC) = 1
), results AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$.response[*]')) AS item,
           generate_subscripts(json_extract(body, '$.response[*]'), 1)::INT AS element_index
    FROM searches r
    WHERE status = 200 AND json_valid(body)
), found AS (
    SELECT reply_id, element_index, league_name, country_name,
           if(json_type(item, '$.league.id') LIKE '%BIGINT', try_cast(item ->> '$.league.id' AS BIGINT), NULL)
               AS found_id,
           if(json_type(item, '$.league.name') = 'VARCHAR', item ->> '$.league.name', NULL) AS found_name,
           if(json_type(item, '$.country.name') = 'VARCHAR', item ->> '$.country.name', NULL) AS found_country
    FROM results
), tables AS (
    SELECT * FROM season_replies
    WHERE season = 2022 AND page IS NULL
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, reply_id DESC) = 1
), fetched AS (
    SELECT t.* FROM found JOIN tables t ON t.league_id = found_id
    WHERE found_name = league_name AND found_country = country_name
), items AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$.response[*]')) AS item,
           generate_subscripts(json_extract(body, '$.response[*]'), 1)::INT AS element_index
    FROM fetched r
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
SELECT n[1] AS rank, n[2] AS team_id, team_name, n[3] AS points, n[4] AS goals_diff,
       n[5] AS season, n[6] AS league_id
FROM records
