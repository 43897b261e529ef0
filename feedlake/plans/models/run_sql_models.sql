-- The size of each model's result.
SELECT 1 AS step, 'teams' AS model, count(*) AS row_count, 4 AS column_count, true AS published FROM raw_teams
UNION ALL
SELECT 2, 'standings', count(*), 3, true FROM raw_standings
UNION ALL
SELECT 3, 'teams_standings', count(*), 7, false FROM raw_teams LEFT JOIN raw_standings USING (team_id)
