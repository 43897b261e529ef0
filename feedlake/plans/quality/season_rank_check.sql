-- The ranks outside the range that points and goals allow.
WITH entries AS (
    SELECT * FROM season_standings
    WHERE COLUMNS(* EXCLUDE (team_name)) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, season, team_id ORDER BY rank, points DESC, goals_diff DESC) = 1
)
SELECT league_id, season, team_id, rank,
       rank() OVER best_first AS expected_from, count(*) OVER best_first AS expected_to
FROM entries
WINDOW best_first AS (PARTITION BY league_id, season ORDER BY points DESC, goals_diff DESC)
QUALIFY rank NOT BETWEEN expected_from AND expected_to
