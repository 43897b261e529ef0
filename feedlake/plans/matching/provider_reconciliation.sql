-- How the linked teams' positions compare, per pair of leagues.
WITH links AS (
    SELECT * FROM team_crosswalk
    WHERE p1_team_id IS NOT NULL AND p2_team_id NOT IN ('', 'None')
    QUALIFY row_number() OVER (PARTITION BY p1_team_id ORDER BY linked_at DESC, p2_team_id) = 1
), ranks AS (
    SELECT league_id AS p1_league_id, team_id AS p1_team_id, min(rank) AS rank
    FROM season_standings
    WHERE season = 2022 AND league_id IS NOT NULL AND rank IS NOT NULL
    GROUP BY ALL
), positions AS (
    SELECT league_id AS p2_league_id, team_id AS p2_team_id,
           min(nullif(try_cast(regexp_extract(overall_league_position, '^[0-9]{1,9}$') AS INT), 0)) AS pos
    FROM raw_standings
    WHERE league_id NOT IN ('', 'None')
    GROUP BY ALL
    HAVING pos IS NOT NULL
)
SELECT p1_league_id, p2_league_id, count(*) AS compared, count(*) FILTER (rank = pos) AS agreeing,
       max(abs(rank - pos)) AS max_gap
FROM ranks JOIN links USING (p1_team_id) JOIN positions USING (p2_team_id)
GROUP BY ALL
