-- One record per club, provider 2's values first.
WITH links AS (
    SELECT * FROM team_crosswalk
    WHERE p1_team_id IS NOT NULL AND p2_team_id NOT IN ('', 'None')
    QUALIFY row_number() OVER (PARTITION BY p1_team_id ORDER BY linked_at DESC, p2_team_id) = 1
), sources AS (
    SELECT 'API2' AS provider, *, NULL AS p1_name FROM raw_teams WHERE team_id NOT IN ('', 'None')
    UNION ALL
    SELECT if(p2_team_id IS NULL, 'API1', 'API2'), coalesce(p2_team_id, team_id::VARCHAR), NULL, NULL, NULL, team_name
    FROM season_standings LEFT JOIN links ON p1_team_id = team_id
    WHERE team_id IS NOT NULL
)
SELECT provider, team_id,
       coalesce(min(team_name) FILTER (team_name NOT IN ('', 'None')),
                min(p1_name) FILTER (p1_name NOT IN ('', 'None'))) AS team_name,
       min(team_country) FILTER (team_country NOT IN ('', 'None')) AS team_country,
       min(team_founded) FILTER (team_founded NOT IN ('', 'None')) AS team_founded,
       count(*) AS source_rows
FROM sources
GROUP BY provider, team_id
