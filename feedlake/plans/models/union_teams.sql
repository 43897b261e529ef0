-- Both providers' teams.
SELECT 'API2' AS provider, * FROM raw_teams
UNION ALL
SELECT DISTINCT 'API1', team_id::VARCHAR, team_name, NULL, NULL FROM season_standings
