-- All team snapshots with their run ids.
SELECT strftime(run_at, '%Y%m%d-%H%M%S') AS run_id, * EXCLUDE (run_at) FROM team_snapshots
