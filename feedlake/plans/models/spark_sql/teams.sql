-- Silver teams: the raw rows as they are.
SELECT team_id, team_name, team_country, team_founded
FROM IDENTIFIER(:teams)
