-- The distinct URLs that the lists call for.
SELECT 'teams' AS endpoint, '/?action=get_teams&league_id=' || league_id AS url FROM league_requests
UNION
SELECT 'standings', '/?action=get_standings&league_id=' || league_id FROM league_requests
UNION
SELECT 'leagues',
       '/leagues?name=' || replace(url_encode(league_name), '%2F', '/')
           || '&country=' || replace(url_encode(lower(country_name)), '%2F', '/')
FROM league_requests WHERE league_name IS NOT NULL AND country_name IS NOT NULL
UNION
SELECT 'season_table', '/standings?league=' || league_id || '&season=' || season FROM season_requests
