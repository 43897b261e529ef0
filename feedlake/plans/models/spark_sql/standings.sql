-- Silver standings: the raw rows as they are.
SELECT league_id, team_id, overall_league_position
FROM IDENTIFIER(:standings)
