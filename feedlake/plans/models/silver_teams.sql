-- The raw teams, unchanged.
SELECT team_id, team_name, team_country, team_founded FROM raw_teams
