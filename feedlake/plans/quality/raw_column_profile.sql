-- Counts per column of the raw tables.
WITH cells AS (
    SELECT 'raw_teams' AS table_name, * FROM raw_teams UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_standings', * FROM raw_standings UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (v IS NULL) AS null_count,
       count(*) FILTER (v = '') AS empty_count,
       count(*) FILTER (v = 'None') AS none_count,
       count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_count,
       count(*) FILTER (regexp_full_match(v, '[0-9]+')) AS digit_count,
       count(DISTINCT v) AS distinct_count,
       max(length(v))::INT AS max_length
FROM cells
GROUP BY ALL
