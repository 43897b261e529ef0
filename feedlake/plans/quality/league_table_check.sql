-- Whether each league table lists its teams once, in positions 1 to n.
WITH listed AS (
    SELECT *, nullif(try_cast(regexp_extract(overall_league_position, '^[0-9]{1,9}$') AS INT), 0) AS pos,
           count(*) OVER (PARTITION BY league_id, run_at) AS entries,
           count(*) OVER (PARTITION BY league_id, run_at, pos) AS holders
    FROM (SELECT DISTINCT * EXCLUDE (stored_at) FROM standing_snapshots WHERE league_id NOT IN ('', 'None'))
)
SELECT league_id, run_at, entries,
       count(DISTINCT team_id) FILTER (team_id NOT IN ('', 'None')) AS teams,
       count(*) FILTER (pos IS NULL) AS unreadable,
       count(DISTINCT pos) FILTER (holders > 1) AS shared,
       entries - count(DISTINCT pos) FILTER (pos <= entries) AS gaps,
       teams = entries AND gaps = 0 AS is_valid
FROM listed
GROUP BY league_id, run_at, entries
