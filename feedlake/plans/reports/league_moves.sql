-- The teams that changed league between consecutive seasons.
WITH places AS (
    SELECT * FROM season_standings
    WHERE COLUMNS(['league_id', 'season', 'team_id', 'rank']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id, season ORDER BY league_id, rank) = 1
)
SELECT b.team_id, b.season, a.league_id AS from_league_id, b.league_id AS to_league_id,
       a.rank AS from_rank, b.rank AS to_rank
FROM places a
JOIN places b ON b.team_id = a.team_id AND b.season = a.season + 1 AND b.league_id <> a.league_id
