-- Each league season's champion and spread of points.
WITH entries AS (
    SELECT * FROM season_standings
    WHERE COLUMNS(* EXCLUDE (team_name)) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, season, team_id ORDER BY rank, points DESC, goals_diff DESC) = 1
), tables AS (
    SELECT league_id, season, count(*) AS teams, first(team_id ORDER BY rank, points DESC, team_id) AS champion_id,
           list(points ORDER BY rank, points DESC, team_id) AS in_order,
           avg(points) AS mean_points, stddev_pop(points) AS points_stddev
    FROM entries
    GROUP BY ALL
)
SELECT t.league_id, t.season, t.teams, t.champion_id, t.in_order[1] - t.in_order[2] AS title_margin,
       t.mean_points, t.points_stddev, t.champion_id = earlier.champion_id AS defended
FROM tables t
LEFT JOIN tables earlier ON earlier.league_id = t.league_id AND earlier.season = t.season - 1
