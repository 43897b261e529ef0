-- Gold as it could have been known on 1 March 2023.
WITH teams AS (
    SELECT * FROM team_snapshots
    WHERE run_at <= TIMESTAMP '2023-03-01'
    QUALIFY run_at = max(run_at) OVER ()
), standings AS (
    SELECT league_id, team_id, overall_league_position, run_at AS standings_run_at FROM standing_snapshots
    WHERE greatest(run_at, stored_at) <= TIMESTAMP '2023-03-01'
    QUALIFY run_at = max(run_at) OVER (PARTITION BY league_id)
)
SELECT t.team_id AS team_key, t.team_name, t.team_country, t.team_founded, s.*
FROM teams t
LEFT JOIN standings s ON s.team_id = t.team_id
