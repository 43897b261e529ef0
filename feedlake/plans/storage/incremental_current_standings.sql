-- Each team's last position, from the whole history at once.
WITH positions AS (
    SELECT league_id, team_id, run_at,
           min(nullif(try_cast(regexp_extract(overall_league_position, '^[0-9]{1,9}$') AS INT), 0)) AS pos
    FROM standing_snapshots
    WHERE league_id NOT IN ('', 'None') AND team_id NOT IN ('', 'None')
    GROUP BY ALL
    HAVING pos IS NOT NULL
)
SELECT league_id, team_id, arg_max(pos, run_at) AS last_position,
       min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM positions
GROUP BY ALL
