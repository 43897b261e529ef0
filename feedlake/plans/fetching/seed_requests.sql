-- The distinct requests that the lists call for.
SELECT unnest(['teams', 'standings']) AS endpoint, league_id, NULL AS league_name, NULL AS country_name, NULL AS season
FROM league_requests
UNION
SELECT 'leagues', NULL, league_name, country_name, NULL
FROM league_requests WHERE league_name IS NOT NULL AND country_name IS NOT NULL
UNION
SELECT 'season_table', league_id, NULL, NULL, season FROM season_requests
