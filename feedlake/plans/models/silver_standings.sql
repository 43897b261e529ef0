-- The raw standings, unchanged.
SELECT league_id, team_id, overall_league_position FROM raw_standings
