-- The distinct rows of each league's last run of each day.
SELECT DISTINCT strftime(run_at, '%Y-%m') AS run_month, run_at, league_id, team_id, overall_league_position
FROM standing_snapshots
QUALIFY run_at = max(run_at) OVER (PARTITION BY league_id, run_at::DATE)
