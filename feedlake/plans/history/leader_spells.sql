-- Each team's unbroken spells in first place.
WITH positions AS (
    SELECT league_id, team_id, run_at,
           min(nullif(try_cast(regexp_extract(overall_league_position, '^[0-9]{1,9}$') AS INT), 0)) AS pos
    FROM standing_snapshots
    WHERE league_id NOT IN ('', 'None') AND team_id NOT IN ('', 'None')
    GROUP BY ALL
    HAVING pos IS NOT NULL
), runs AS (
    SELECT league_id, run_at, row_number() OVER in_order AS run_number, lead(run_at) OVER in_order AS next_run_at
    FROM (SELECT DISTINCT league_id, run_at FROM positions)
    WINDOW in_order AS (PARTITION BY league_id ORDER BY run_at)
), leads AS (
    SELECT *, run_number - row_number() OVER (PARTITION BY league_id, team_id ORDER BY run_at) AS spell
    FROM positions JOIN runs USING (league_id, run_at)
    WHERE pos = 1
)
SELECT league_id, team_id, min(run_at) AS first_run_at, max(run_at) AS last_run_at, count(*) AS runs,
       arg_max_null(next_run_at, run_at) AS ended_at
FROM leads
GROUP BY league_id, team_id, spell
