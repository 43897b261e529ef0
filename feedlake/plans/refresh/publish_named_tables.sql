-- Silver from the second of two runs, and the snapshots of both.
WITH replies AS (
    SELECT entity, body, status, runs.run_at
    FROM (
        SELECT 'teams' AS entity, * FROM team_replies
        UNION ALL
        SELECT 'standings', * FROM standing_replies
    )
    JOIN (VALUES (TIMESTAMP '2023-06-01 06:00:00'), (TIMESTAMP '2023-06-12 06:00:00')) AS runs(run_at)
        ON fetched_at < runs.run_at
    WHERE league_id IN (SELECT league_id FROM league_requests)
    QUALIFY row_number() OVER (PARTITION BY runs.run_at, entity, league_id ORDER BY fetched_at DESC, reply_id DESC) = 1
), elements AS (
    SELECT entity, run_at, unnest(json_extract(body, '$[*]')) AS e
    FROM replies
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
), records AS (
    SELECT *, list_transform(
        ['team_key', 'team_name', 'team_country', 'team_founded', 'league_id', 'team_id',
         'overall_league_position'],
        lambda k: CASE json_type(e, k)
            WHEN 'NULL' THEN 'None'
            WHEN 'BOOLEAN' THEN if((e ->> k) = 'true', 'True', 'False')
            ELSE coalesce(e ->> k, '')
        END
    ) AS v
    FROM elements
    WHERE json_type(e) = 'OBJECT'
), teams AS (
    SELECT run_at, v[1] AS team_id, v[2] AS team_name, v[3] AS team_country, v[4] AS team_founded
    FROM records WHERE entity = 'teams'
), standings AS (
    SELECT run_at, v[5] AS league_id, v[6] AS team_id, v[7] AS overall_league_position
    FROM records WHERE entity = 'standings'
)
SELECT 'team_snapshots' AS table_name, * FROM teams
UNION ALL BY NAME
SELECT 'standing_snapshots' AS table_name, * FROM standings
UNION ALL BY NAME
SELECT 'silver_teams' AS table_name, * EXCLUDE (run_at) FROM teams WHERE run_at = '2023-06-12 06:00:00'
UNION ALL BY NAME
SELECT 'silver_standings' AS table_name, * EXCLUDE (run_at) FROM standings WHERE run_at = '2023-06-12 06:00:00'
