-- Every provider 2 team with its current positions at both providers.
WITH links AS (
    SELECT * FROM team_crosswalk
    WHERE p1_team_id IS NOT NULL AND p2_team_id NOT IN ('', 'None')
    QUALIFY row_number() OVER (PARTITION BY p1_team_id ORDER BY linked_at DESC, p2_team_id) = 1
), clubs AS (
    SELECT team_id AS team_key,
           min(team_name) FILTER (team_name NOT IN ('', 'None')) AS team_name,
           min(team_country) FILTER (team_country NOT IN ('', 'None')) AS team_country,
           min(team_founded) FILTER (team_founded NOT IN ('', 'None')) AS team_founded
    FROM raw_teams
    WHERE team_id NOT IN ('', 'None')
    GROUP BY team_id
), places AS (
    SELECT team_id AS team_key, 'API2' AS provider, league_id, overall_league_position FROM raw_standings
    UNION
    SELECT p2_team_id, 'API1', league_id::VARCHAR, rank::VARCHAR
    FROM season_standings JOIN links ON p1_team_id = team_id
    WHERE season = 2022
)
SELECT * FROM clubs LEFT JOIN places USING (team_key)
