-- The groups of linked ids, by transitive closure.
WITH RECURSIVE links AS (
    SELECT DISTINCT p1_team_id, p2_team_id FROM team_crosswalk
    WHERE p1_team_id IS NOT NULL AND p2_team_id NOT IN ('', 'None')
), reachable(p1_team_id, other) AS (
    SELECT p1_team_id, p1_team_id FROM links
    UNION
    SELECT r.p1_team_id, b.p1_team_id
    FROM reachable r JOIN links a ON a.p1_team_id = r.other JOIN links b ON b.p2_team_id = a.p2_team_id
), grouped AS (
    SELECT p1_team_id, min(other) AS group_id FROM reachable GROUP BY ALL
), members AS (
    SELECT 'API1' AS provider, p1_team_id::VARCHAR AS team_id, group_id FROM grouped
    UNION
    SELECT 'API2', p2_team_id, group_id FROM grouped JOIN links USING (p1_team_id)
)
SELECT *, count(*) FILTER (provider = 'API1') OVER (PARTITION BY group_id) AS p1_members,
       count(*) FILTER (provider = 'API2') OVER (PARTITION BY group_id) AS p2_members
FROM members
