-- The team ids that don't join one to one.
WITH counts AS (
    SELECT team_id, coalesce(t.n, 0) AS team_rows, coalesce(s.n, 0) AS standing_rows
    FROM (SELECT team_id, count(*) AS n FROM raw_teams GROUP BY ALL) t
    FULL JOIN (SELECT team_id, count(*) AS n FROM raw_standings GROUP BY ALL) s USING (team_id)
)
SELECT team_id,
       CASE WHEN team_rows = 0 THEN 'no_team' WHEN standing_rows = 0 THEN 'no_standing' ELSE 'multiplied' END
           AS finding,
       team_rows, standing_rows, if(standing_rows = 0, team_rows, team_rows * standing_rows) AS gold_rows
FROM counts
WHERE team_id IS NOT NULL AND (team_rows, standing_rows) <> (1, 1)
