-- Every team with its standings, if it has any.
SELECT t.team_id AS team_key, t.team_name, t.team_country, t.team_founded, s.*
FROM raw_teams t
LEFT JOIN raw_standings s ON s.team_id = t.team_id
