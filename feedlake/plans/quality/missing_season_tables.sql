-- The absent and incomplete season tables.
WITH expected AS (
    SELECT league_id, unnest(generate_series(2011, 2022)) AS season
    FROM (SELECT DISTINCT league_id FROM season_standings WHERE league_id IS NOT NULL)
), tables AS (
    SELECT league_id, season, count(DISTINCT team_id) AS teams, list_sort(list_distinct(list(rank))) AS ranks
    FROM expected LEFT JOIN season_standings USING (league_id, season)
    GROUP BY ALL
)
SELECT league_id, season, if(teams = 0, 'absent', 'incomplete') AS finding, teams,
       EXISTS (
           SELECT 1 FROM season_requests q WHERE q.league_id = t.league_id AND q.season = t.season AND pages >= 1
       ) AS requested
FROM tables t
WHERE teams = 0 OR ranks <> generate_series(1, teams)
