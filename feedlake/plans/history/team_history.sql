-- The periods in which each team's values held.
WITH team_runs AS (
    SELECT * FROM team_snapshots
    WHERE team_id NOT IN ('', 'None')
    QUALIFY row_number() OVER (
        PARTITION BY team_id, run_at
        ORDER BY team_name DESC NULLS LAST, team_country DESC NULLS LAST, team_founded DESC NULLS LAST
    ) = 1
), compared AS (
    SELECT *, [team_name, team_country, team_founded] AS record,
           record IS DISTINCT FROM lag(record) OVER (PARTITION BY team_id ORDER BY run_at) AS changed
    FROM team_runs
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY team_id ORDER BY run_at)::INT AS version FROM compared
)
SELECT team_id, version, team_name, team_country, team_founded, min(run_at) AS valid_from,
       lead(min(run_at)) OVER (PARTITION BY team_id ORDER BY version) AS valid_to, max(run_at) AS last_seen
FROM numbered
GROUP BY team_id, version, team_name, team_country, team_founded
