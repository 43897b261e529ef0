-- One result per league, season and team, with its table's size and its surplus over the mean.
SELECT *, count(*) OVER league AS teams, points - avg(points) OVER league AS surplus
FROM (
    SELECT DISTINCT ON (league_id, season, team_id) * EXCLUDE (team_name) FROM season_standings
    WHERE COLUMNS(* EXCLUDE (team_name)) IS NOT NULL
    ORDER BY rank, points DESC, goals_diff DESC
)
WINDOW league AS (PARTITION BY league_id, season)
