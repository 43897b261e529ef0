-- One typed row per team and league.
WITH teams AS (
    SELECT team_id, min(team_name) AS team_name, min(team_country) AS team_country,
           min(try_cast(regexp_extract(team_founded, '^[0-9]{4}$') AS INT)) AS founded_year
    FROM (SELECT nullif(nullif(trim(COLUMNS(*), ' '), ''), 'None') FROM raw_teams)
    WHERE team_id IS NOT NULL
    GROUP BY ALL
), standings AS (
    SELECT team_id, league_id,
           min(nullif(try_cast(regexp_extract(overall_league_position, '^[0-9]{1,9}$') AS INT), 0)) AS league_position
    FROM (SELECT nullif(nullif(trim(COLUMNS(*), ' '), ''), 'None') FROM raw_standings)
    WHERE league_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM teams LEFT JOIN standings USING (team_id)
