-- Teams by country and founding decade, with totals.
WITH origins AS (
    SELECT team_id, min(nullif(nullif(lower(trim(team_country, ' ')), ''), 'none')) AS country,
           min(try_cast(regexp_extract(team_founded, '^[0-9]{4}$') AS INT)) AS founded_year
    FROM raw_teams
    WHERE team_id NOT IN ('', 'None')
    GROUP BY ALL
)
SELECT ['decade', 'country', NULL, 'all'][grouping(country, decade) + 1] AS level, country, decade, count(*) AS teams,
       count(*) FILTER (team_id IN (SELECT team_id FROM raw_standings)) AS ranked_teams,
       count(*) FILTER (team_id IN (SELECT team_id FROM raw_standings WHERE overall_league_position = '1')) AS leaders
FROM (SELECT *, founded_year // 10 * 10 AS decade FROM origins)
GROUP BY ROLLUP (country, decade)
