-- The differences between each league's consecutive runs.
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
), earlier AS (
    SELECT league_id, next_run_at AS run_at, team_id, pos AS old_position
    FROM positions JOIN runs USING (league_id, run_at)
    WHERE next_run_at IS NOT NULL
), later AS (
    SELECT league_id, run_at, team_id, pos AS new_position
    FROM positions JOIN runs USING (league_id, run_at)
    WHERE run_number > 1
)
SELECT league_id, run_at, team_id,
       CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed' ELSE 'moved' END
           AS change_type,
       old_position, new_position
FROM earlier FULL JOIN later USING (league_id, run_at, team_id)
WHERE old_position IS DISTINCT FROM new_position
