-- The newest teams snapshot.
SELECT * EXCLUDE (run_at) FROM team_snapshots WHERE run_at = (SELECT max(run_at) FROM team_snapshots)
