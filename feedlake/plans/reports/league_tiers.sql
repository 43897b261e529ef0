-- Each league's distance from a top league, by breadth-first search.
WITH RECURSIVE played AS (
    SELECT * FROM season_standings WHERE COLUMNS(['league_id', 'season', 'team_id']) IS NOT NULL
), feeds AS (
    SELECT DISTINCT a.league_id, b.league_id AS target
    FROM played a JOIN played b ON b.team_id = a.team_id AND b.season = a.season + 1 AND b.league_id <> a.league_id
    WHERE a.rank = 1
), reached(league_id, tier, top_league_id) USING KEY (league_id) AS (
    SELECT DISTINCT league_id, 1, league_id FROM played ANTI JOIN feeds USING (league_id)
    UNION ALL
    SELECT f.league_id, min(r.tier) + 1, min(r.top_league_id)
    FROM feeds f JOIN reached r ON r.league_id = f.target
    WHERE f.league_id NOT IN (SELECT league_id FROM recurring.reached)
    GROUP BY f.league_id
)
SELECT * FROM (SELECT DISTINCT league_id FROM played) LEFT JOIN reached USING (league_id)
