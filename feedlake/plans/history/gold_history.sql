-- Every past standing with the team as last recorded by then.
WITH team_runs AS (
    SELECT * FROM team_snapshots
    WHERE team_id NOT IN ('', 'None')
    QUALIFY row_number() OVER (
        PARTITION BY team_id, run_at
        ORDER BY team_name DESC NULLS LAST, team_country DESC NULLS LAST, team_founded DESC NULLS LAST
    ) = 1
)
SELECT s.run_at, s.league_id, s.team_id, s.overall_league_position,
       t.team_name, t.team_country, t.team_founded, t.run_at AS team_run_at
FROM standing_snapshots s
ASOF LEFT JOIN team_runs t ON t.team_id = s.team_id AND t.run_at <= s.run_at
