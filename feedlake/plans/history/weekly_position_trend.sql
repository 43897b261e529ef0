-- Each team's positions week by week.
WITH positions AS (
    SELECT league_id, team_id, run_at,
           min(nullif(try_cast(regexp_extract(overall_league_position, '^[0-9]{1,9}$') AS INT), 0)) AS pos
    FROM standing_snapshots
    WHERE league_id NOT IN ('', 'None') AND team_id NOT IN ('', 'None')
    GROUP BY ALL
    HAVING pos IS NOT NULL
), weeks AS (
    SELECT league_id, team_id, date_trunc('week', run_at)::DATE AS week_start,
           arg_max(pos, run_at) AS closing_position, min(pos) AS best_position, max(pos) AS worst_position
    FROM positions
    GROUP BY ALL
)
SELECT *,
       min(closing_position) OVER (team RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
           - closing_position AS climb,
       avg(closing_position) OVER (team RANGE INTERVAL 21 DAYS PRECEDING) AS average_4w
FROM weeks
WINDOW team AS (PARTITION BY league_id, team_id ORDER BY week_start)
