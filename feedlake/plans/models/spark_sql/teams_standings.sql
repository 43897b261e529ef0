-- Gold: every team with its league positions, if it has any.
-- An id such as '' can repeat on both sides. The pairs of such an id are laid out as a grid with
-- cells of about 2,000 by 2,000 rows, and the cells go to different tasks. Other ids have one cell.
WITH ids AS (
    SELECT team_id, true AS is_team FROM IDENTIFIER(:teams)
    UNION ALL
    SELECT team_id, false FROM IDENTIFIER(:standings)
), grids AS (
    SELECT team_id, count_if(is_team) DIV 2000 + 1 AS height,
           count_if(NOT is_team AND team_id IS NOT NULL) DIV 2000 + 1 AS width
    FROM ids
    GROUP BY team_id
    HAVING height * width > 1
    -- An id outside the heaviest thousand is under 0.1% of the work, and is joined in one cell.
    ORDER BY height * width DESC, team_id
    LIMIT 1000
), team_cells AS (
    SELECT /*+ BROADCAST(g) */ t.*, coalesce(g.width, 1) AS width, pmod(t.lot, coalesce(g.height, 1)) AS cell_row,
           explode(sequence(0, coalesce(g.width, 1) - 1)) AS cell_column
    FROM (SELECT *, xxhash64(monotonically_increasing_id()) AS lot FROM IDENTIFIER(:teams)) AS t
    LEFT JOIN grids AS g ON g.team_id <=> t.team_id
), standing_cells AS (
    SELECT /*+ BROADCAST(g) */ s.*, pmod(s.lot, coalesce(g.width, 1)) AS cell_column,
           explode(sequence(0, coalesce(g.height, 1) - 1)) AS cell_row
    FROM (
        SELECT *, xxhash64(monotonically_increasing_id()) AS lot FROM IDENTIFIER(:standings) WHERE team_id IS NOT NULL
    ) AS s
    LEFT JOIN grids AS g ON g.team_id <=> s.team_id
)
SELECT t.team_id AS team_key, t.team_name, t.team_country, t.team_founded,
       s.league_id, s.team_id, s.overall_league_position
-- Left to itself, Spark would merge the cells again, because they are small until they are joined.
FROM (SELECT /*+ REPARTITION(:tasks, team_id, cell_row, cell_column) */ * FROM team_cells) AS t
LEFT JOIN standing_cells AS s ON s.team_id = t.team_id AND s.cell_row = t.cell_row AND s.cell_column = t.cell_column
-- An id with several columns has standings, even if one of the columns drew none.
WHERE t.width = 1 OR s.team_id IS NOT NULL
