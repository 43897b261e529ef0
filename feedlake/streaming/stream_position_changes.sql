-- Each team's rises and falls, from the whole history at once.
WITH positions AS (
    SELECT league_id, team_id, run_at,
           min(nullif(try_cast(regexp_extract(overall_league_position, '^[0-9]{1,9}$') AS INT), 0)) AS pos
    FROM standing_snapshots
    WHERE league_id NOT IN ('', 'None') AND team_id NOT IN ('', 'None')
    GROUP BY ALL
    HAVING pos IS NOT NULL
), steps AS (
    SELECT *, pos - lag(pos) OVER (PARTITION BY league_id, team_id ORDER BY run_at) AS step FROM positions
)
SELECT league_id, team_id, count(*) AS runs, arg_max(pos, run_at) AS current_position,
       count(*) FILTER (step < 0) AS rises, count(*) FILTER (step > 0) AS falls,
       max(run_at) FILTER (step <> 0) AS last_change_at
FROM steps
GROUP BY ALL
