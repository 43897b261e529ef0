-- Every team with its standings in each league's newest run.
WITH standings AS (
    SELECT DISTINCT league_id, team_id, overall_league_position, run_at FROM standing_snapshots
    WHERE league_id NOT IN ('', 'None')
    QUALIFY run_at = max(run_at) OVER (PARTITION BY league_id)
)
SELECT t.team_id AS team_key, t.team_name, t.team_country, t.team_founded, s.*
FROM raw_teams t
LEFT JOIN standings s ON s.team_id = t.team_id
