-- The standings history as numbers, with the first column that doesn't fit.
SELECT run_at,
       try_cast(regexp_extract(s.league_id, '^[0-9]{1,18}$') AS BIGINT) AS league_id,
       try_cast(regexp_extract(s.team_id, '^[0-9]{1,18}$') AS BIGINT) AS team_id,
       try_cast(regexp_extract(s.overall_league_position, '^[0-9]{1,18}$') AS BIGINT) AS overall_league_position,
       CASE
           WHEN NOT regexp_full_match(s.league_id, 'None|[0-9]{0,18}') THEN 'league_id'
           WHEN NOT regexp_full_match(s.team_id, 'None|[0-9]{0,18}') THEN 'team_id'
           WHEN NOT regexp_full_match(s.overall_league_position, 'None|[0-9]{0,18}') THEN 'overall_league_position'
       END AS misfit
FROM standing_snapshots s
