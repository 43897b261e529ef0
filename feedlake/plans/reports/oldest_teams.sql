-- The ten oldest teams of each country.
WITH origins AS (
    SELECT team_id, min(nullif(nullif(lower(trim(team_country, ' ')), ''), 'none')) AS country,
           min(try_cast(regexp_extract(team_founded, '^[0-9]{4}$') AS INT)) AS founded_year
    FROM raw_teams
    WHERE team_id NOT IN ('', 'None')
    GROUP BY ALL
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY founded_year, team_id)::INT AS place,
       team_id, founded_year,
       (
           SELECT min(nullif(try_cast(regexp_extract(overall_league_position, '^[0-9]{1,9}$') AS INT), 0))
           FROM raw_standings s WHERE s.team_id = origins.team_id
       ) AS best_position
FROM origins
WHERE country IS NOT NULL AND founded_year IS NOT NULL
QUALIFY place <= 10
