-- Each league's table over all seasons.
WITH entries AS (
    SELECT * FROM season_standings
    WHERE COLUMNS(* EXCLUDE (team_name)) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, season, team_id ORDER BY rank, points DESC, goals_diff DESC) = 1
)
SELECT league_id, team_id, count(*) AS seasons, min(season) AS first_season, max(season) AS last_season,
       sum(points)::BIGINT AS total_points, sum(goals_diff)::BIGINT AS total_goals_diff,
       count(*) FILTER (rank = 1) AS titles, min(rank) AS best_rank,
       rank() OVER (PARTITION BY league_id ORDER BY total_points DESC, total_goals_diff DESC) AS place
FROM entries
GROUP BY league_id, team_id
