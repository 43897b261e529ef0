-- Both providers' standings.
SELECT 'API1' AS provider, league_id::VARCHAR AS league_id, team_id::VARCHAR AS team_id,
       rank::VARCHAR AS overall_league_position, season, points, goals_diff
FROM season_standings
UNION ALL
SELECT 'API2', *, NULL, NULL, NULL FROM raw_standings
